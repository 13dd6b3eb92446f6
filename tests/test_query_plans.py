"""Tests for the physical plan properties that operators rely on to scale."""

import re

import pytest

from barsmith.operators.bars import build_live_bars
from barsmith.operators.history import rollup
from barsmith.operators.lateness import late_ticks
from barsmith.operators.lookups import asof_prices, range_lookup
from barsmith.operators.ticks import parse_priced_ticks, parse_symbol_ticks
from barsmith.sources.datasets import read_table


@pytest.fixture
def records(spark, small_dir):
    return read_table(spark, small_dir, "ticks")


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def test_live_bars_aggregate_before_shuffle_and_use_no_python_udfs(records, plan):
    bars_df = build_live_bars(parse_priced_ticks(records))
    assert re.findall(
        r"Exchange hashpartitioning.*\n.*(partial_min_by)", plan(bars_df)
    ) == ["partial_min_by"]
    assert plan(bars_df).count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Pandas|Arrow", plan(bars_df))
    assert "symbol:string" not in plan(bars_df, "formatted")


def test_join_side_above_threshold_is_not_broadcast(cramped, records, plan):
    assert "Broadcast" not in plan(build_live_bars(parse_priced_ticks(records)))


def test_price_is_parsed_once_and_symbol_filter_is_pushed_down(records, plan):
    ticks_plan = plan(
        parse_symbol_ticks(records).select("symbol", "price"), "formatted"
    )
    assert ticks_plan.count("try_cast(price_text") == 1
    assert "PushedFilters: [IsNotNull(symbol)]" in ticks_plan


def test_late_ticks_avoids_single_partition_sort(records, plan):
    window_nodes = [
        line
        for line in plan(late_ticks(records)).splitlines()
        if "Window [max(event_time" in line
    ]
    assert window_nodes and all(
        "windowspecdefinition(_block" in line for line in window_nodes
    )


@pytest.mark.parametrize("lookup", [range_lookup, asof_prices])
def test_lookups_avoid_cartesian_and_range_joins(spark, small_dir, plan, lookup):
    result_df = lookup(
        read_table(spark, small_dir, "bar_lookups"),
        read_table(spark, small_dir, "bar_history"),
    )
    assert not re.search(r"NestedLoop|Cartesian|Join .*[<>]", plan(result_df))


def test_rollup_uses_one_scan_and_two_shuffles(spark, small_dir, plan):
    rollup_plan = plan(rollup(read_table(spark, small_dir, "bar_history")))
    assert (rollup_plan.count("FileScan"), rollup_plan.count("Exchange")) == (1, 2)

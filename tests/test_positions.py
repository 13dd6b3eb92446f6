"""Tests for packing a multi-column sort key into one number, which lets bar aggregation avoid a sort."""

import re
from itertools import product

import pytest

from barsmith.functions.columns import ARRIVAL_ORDER
from barsmith.operators import lateness
from barsmith.operators.bars import compare_job_outputs
from barsmith.operators.positions import POSITION, with_position
from tests.rows import make_tick_records, timestamp_at, create_df

EXTREMES = [-(2**63), -1, 2**63 - 2, 2**63 - 1]


@pytest.mark.parametrize(
    ("partitions", "offsets", "expected"),
    [
        ([None, 0, 5], [None, -3, 0, 1], (POSITION,)),
        ([None, 0, 5], [None, *EXTREMES], (POSITION,)),
        ([None], [0, 1], (POSITION,)),
        ([], [], (POSITION,)),
        (EXTREMES, EXTREMES, ARRIVAL_ORDER),
    ],
    ids=["narrow", "any offset", "only nulls", "no rows", "too wide for a number"],
)
def test_positions_preserve_order_and_are_unique(spark, partitions, offsets, expected):
    arrival_keys = list(
        product(
            [None, timestamp_at(0), timestamp_at(0.000001), timestamp_at(10**8)],
            partitions,
            offsets,
        )
    )
    records = [
        (partition, offset, str(i), "1", timestamp_at(0), ts)
        for i, (ts, partition, offset) in enumerate(arrival_keys)
    ]
    df, order_cols = with_position(
        create_df(spark, "ticks", records[::-1]), ARRIVAL_ORDER
    )
    assert order_cols == expected
    assert [int(row.symbol) for row in df.orderBy(*order_cols).collect()] == list(
        range(len(arrival_keys))
    )
    assert df.select(*order_cols).distinct().count() == len(arrival_keys)


def test_compare_job_outputs_uses_hash_aggregation(spark, monkeypatch, capsys):
    original_broadcast = lateness.broadcast_if_small
    monkeypatch.setattr(
        lateness,
        "broadcast_if_small",
        lambda df, name: df.explain() or original_broadcast(df, name),
    )
    records = [
        *make_tick_records([(0, "1"), (1, "0")]),
        (3, 2**62, "A", "2", timestamp_at(60), timestamp_at(2)),
    ]
    compare_job_outputs(create_df(spark, "ticks", records)).explain()
    assert set(
        re.findall(r"(\w+Aggregate)\(.*partial_min", capsys.readouterr().out)
    ) == {"HashAggregate"}

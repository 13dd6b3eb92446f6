import re
from collections import defaultdict
from itertools import combinations, product

import pytest

from barsmith.llm.filters import decontamination
from barsmith.llm.filters.decontamination import (
    MatchConfig,
    benchmark_overlaps,
    detect_contamination,
)
from barsmith.llm.queries import benchmark_contamination, read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    replace_words,
    generate_text,
    create_text_df,
)


def brute_force_overlaps(docs: list[str], items: list[str]) -> list[tuple]:
    match_starts = defaultdict(list)
    docs, items = (
        [re.findall(r"[^\W_]+", text.lower()) for text in texts]
        for texts in (docs, items)
    )
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        window_size, max_mismatches = (
            (13, 2) if len(item) >= 13 else (max(7, len(item)), 0)
        )
        for doc_start, item_start in product(
            range(len(doc) - window_size + 1), range(len(item) - window_size + 1)
        ):
            if (
                sum(
                    doc[doc_start + i] != item[item_start + i]
                    for i in range(window_size)
                )
                <= max_mismatches
            ):
                match_starts[
                    doc_id, item_id, doc_start - item_start, window_size
                ].append(doc_start)
    return [
        (
            doc_id,
            item_id,
            min(starts),
            min(starts) - offset,
            max(starts) - min(starts) + window_size,
        )
        for (doc_id, item_id, offset, window_size), starts in match_starts.items()
    ]


def test_match_config_rejects_masks_with_incomplete_coverage():
    with pytest.raises(ValueError, match="substitutions at"):
        MatchConfig(masks=("1111111",))


@pytest.mark.parametrize(
    ("filter_bits", "crowd"),
    [(1 << 29, 256), (64, 256), (1 << 29, 0)],
    ids=["usual", "saturated", "crowded"],
)
def test_overlaps_match_brute_force_for_all_substitution_positions(
    spark, monkeypatch, filter_bits, crowd
):
    monkeypatch.setattr(decontamination, "MOST_FILTER_BITS", filter_bits)
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    items = [
        generate_text(1, 13),
        generate_text(2, 40),
        generate_text(3, 8),
        generate_text(4, 6),
        generate_text(5, 30, 2),
    ]
    docs = [
        replace_words(items[0], positions)
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    docs += [
        f"{generate_text(9, 20)} “{item.upper().replace(' ', '!!\n')}”, {generate_text(8, 3)}"
        for item in items
    ]
    docs += [
        replace_words(items[1], range(0, 40, 6)),
        replace_words(items[2], [7]),
        generate_text(6, 30, 2),
    ]
    docs += [
        " ".join(items[1].split()[start:stop])
        for start, stop in ((0, 12), (12, 24), (5, 18), (27, 40))
    ]
    overlaps = benchmark_overlaps(
        create_corpus(spark, docs),
        create_text_df(spark, list(enumerate(items)), "item_id"),
    )
    assert_same_rows(overlaps, brute_force_overlaps(docs, items))


def test_documents_sharing_only_a_common_phrase_are_pruned_before_verification(
    spark, monkeypatch
):
    phrase = "which of the following is true of"
    candidate_ids = []
    original_matching_windows = decontamination._matching_windows

    def spy_matching_windows(hits, matching):
        candidate_ids.extend(
            row.doc_id for row in hits.select("doc_id").distinct().collect()
        )
        return original_matching_windows(hits, matching)

    monkeypatch.setattr(decontamination, "_matching_windows", spy_matching_windows)
    items = [f"{phrase} {generate_text(i, 6)}" for i in range(1000)] + [
        generate_text(1000, 20)
    ]
    clean_docs = [
        replace_words(item, range(7, 13), seed=i) for i, item in enumerate(items[:1000])
    ]
    docs = [replace_words(items[5], [7, 8]), items[1000], *clean_docs]
    overlaps = benchmark_overlaps(
        create_corpus(spark, docs),
        create_text_df(spark, list(enumerate(items)), "item_id"),
    )
    assert collect_by_doc_id(overlaps, "item_id") == {0: 5, 1: 1000} and sorted(
        candidate_ids
    ) == [0, 1]


@pytest.mark.parametrize("crowd", [256, 0], ids=["usual", "crowded"])
def test_handles_edge_cases_and_empty_input(
    spark, monkeypatch, odd_docs, no_docs, crowd
):
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    items = [
        (1, None),
        (2, ""),
        (None, EDGE_CASE_TEXTS[4]),
        (3, LONG_TEXT[-300:]),
        (3, LONG_TEXT[-300:]),
    ]
    benchmark = create_text_df(spark, items, "item_id")
    expected_clean = dict.fromkeys(EDGE_CASE_TEXTS, (False, []))
    expected_contaminated = {4: (True, []), 5: (True, []), 2**63 - 1: (True, [3])}
    assert (
        collect_by_doc_id(
            detect_contamination(odd_docs, benchmark), "contaminated", "item_ids"
        )
        == expected_clean | expected_contaminated
    )
    assert (
        collect_by_doc_id(
            detect_contamination(odd_docs, benchmark.limit(0)),
            "contaminated",
            "item_ids",
        )
        == expected_clean
    )
    assert detect_contamination(no_docs, benchmark).isEmpty()


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, medium_dir
):
    texts = collect_by_doc_id(read_corpus_table(spark, medium_dir), "text")
    items = [
        row.text for row in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = set(
        collect_by_doc_id(
            benchmark_contamination(spark, medium_dir).where("contaminated"), "item_ids"
        )
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )

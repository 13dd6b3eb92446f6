import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barsmith.llm.dedup import regions
from barsmith.llm.dedup.jaccard_join import find_similarity_groups
from barsmith.llm.dedup.regions import RegionLimits, find_linked_members
from barsmith.llm.dedup.shingles import ShingleSimilarity, intersection_sizes
from barsmith.llm.dedup.voronoi import join_region, find_component_roots
from barsmith.llm.queries import near_duplicates
from barsmith.plans.plain_sql import plain_sql
from barsmith.staging import workspace
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    replace_words,
    generate_text,
)

COLUMNS = ("n_shingles", "component_id", "n_links")


def find_connected_components(nodes, links) -> dict:
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in links):
        for src, dst in links:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def brute_force_jaccard_components(
    texts: dict[int, str], similarity: ShingleSimilarity
) -> dict:
    def get_shingles(text: str) -> set:
        words = re.findall(b"[^ \t-\r]+", text.encode().lower())
        starts = range(max(1, len(words) - similarity.words + 1))
        return {tuple(words[start : start + similarity.words]) for start in starts} - {
            ()
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    links = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    roots = find_connected_components(texts, links)
    endpoints = [endpoint for link in links for endpoint in link]
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id], endpoints.count(doc_id))
        for doc_id in texts
    }


def generate_near_duplicates(
    num_groups: int, group_size: int, num_words: int = 120
) -> list[str]:
    """Generate groups of texts that differ by a few words, with similarities above and below typical thresholds."""
    rng = random.Random(num_groups)
    texts = [
        replace_words(
            generate_text(group, num_words),
            rng.sample(range(num_words), rng.randrange(4)),
            rng.randrange(3),
        )
        for group in range(num_groups)
        for _ in range(group_size)
    ]
    return rng.sample(texts, len(texts))


@given(
    *[
        st.lists(
            st.sets(st.integers(0, 3) | st.integers(0, 60), max_size=6),
            min_size=1,
            max_size=30,
        )
    ]
    * 2
)
def test_intersection_sizes_count_frequent_and_rare_elements(left, right):
    as_arrays = (
        [np.array(sorted(members), np.int64) for members in side]
        for side in (left, right)
    )
    assert intersection_sizes(*as_arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=30))
def test_component_root_is_smallest_node_id(links):
    endpoints = np.array(links, np.int64).reshape(-1, 2).T
    assert find_component_roots(25, *endpoints).tolist() == list(
        find_connected_components(range(25), links).values()
    )


def test_voronoi_recursion_finds_each_link_once_with_fewer_comparisons():
    similarity = ShingleSimilarity(4, 85)
    sets = similarity.sets(pa.array(dict.fromkeys(generate_near_duplicates(6, 60))))
    all_indices = np.arange(len(sets))
    link_counts = np.zeros((len(sets), len(sets)), int)
    num_comparisons = 0
    for probes, targets, links in join_region(
        sets, all_indices, all_indices, similarity, pivot_count=8
    ):
        link_counts[np.ix_(probes, targets)] += links
        num_comparisons += links.size
    assert (link_counts == similarity.links(sets, sets)).all()
    assert num_comparisons < link_counts.size / 3


@pytest.mark.parametrize(
    "similarity", [ShingleSimilarity(4, 85), ShingleSimilarity(1, 50)], ids=str
)
def test_groups_and_link_counts_match_brute_force(spark, similarity):
    passage = generate_text(50, 400).split()
    overlapping_texts = [
        " ".join(passage[start : start + 100])
        for start in random.Random(1).sample(range(0, 150, 6), 25)
    ]
    boundary_texts = [
        " ".join(generate_text(60, 23).split()[:length]) for length in (23, 20, 17)
    ]
    short_texts = [
        "a",
        "A",
        "a b",
        "a\n\nb",
        "b a",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "x " * 9,
        "x " * 5,
        "x x x",
    ]
    texts = (
        generate_near_duplicates(5, 20)
        + overlapping_texts
        + boundary_texts
        + short_texts
        + [generate_text(seed, 9, 3) for seed in range(40)]
    )
    actual = collect_by_doc_id(
        find_similarity_groups(create_corpus(spark, texts), similarity), *COLUMNS
    )
    assert actual == brute_force_jaccard_components(dict(enumerate(texts)), similarity)


def test_large_near_duplicate_group_is_split_across_tasks(spark):
    texts = [
        replace_words(generate_text(0, 120), [119], seed) for seed in range(300)
    ] + generate_near_duplicates(2, 60)
    actual = collect_by_doc_id(
        find_similarity_groups(
            create_corpus(spark, texts), limits=RegionLimits(task_load=40_000)
        ),
        *COLUMNS,
    )
    assert actual == brute_force_jaccard_components(
        dict(enumerate(texts)), ShingleSimilarity()
    )


def test_documents_exceeding_task_load_are_still_linked(spark):
    texts = [
        generate_text(0, 3000),
        replace_words(generate_text(0, 3000), range(0, 3000, 60)),
        replace_words(generate_text(0, 3000), range(0, 1000, 9)),
    ]
    actual = collect_by_doc_id(
        find_similarity_groups(
            create_corpus(spark, texts), limits=RegionLimits(task_load=2000)
        ),
        *COLUMNS,
    )
    assert actual == brute_force_jaccard_components(
        dict(enumerate(texts)), ShingleSimilarity()
    )


def test_region_exceeding_task_load_is_split_into_voronoi_cells(spark, monkeypatch):
    texts = list(dict.fromkeys(generate_near_duplicates(4, 40)))
    docs = create_corpus(spark, texts).selectExpr(
        "*", "116L AS n_shingles", "1L AS copies", "array(0L) AS pivots"
    )
    captured_tiles = []
    join_tiles = regions._join_tiles
    monkeypatch.setattr(
        regions,
        "_join_tiles",
        lambda tiles, *args: captured_tiles.append(tiles) or join_tiles(tiles, *args),
    )
    with workspace(spark, "test") as stage:
        rows = find_linked_members(
            docs, ShingleSimilarity(), RegionLimits(task_load=30_000), stage
        ).collect()
        tiles = captured_tiles[0].groupBy("region", "tile").count().collect()
    assert all(
        re.match(r"0/\d", tile.region) and tile["count"] < len(texts) for tile in tiles
    )
    roots = find_connected_components(
        range(len(texts)), [(row.doc_id, row.root) for row in rows]
    )
    actual = {
        doc_id: (116, root, sum(row.n_links for row in rows if row.doc_id == doc_id))
        for doc_id, root in roots.items()
    }
    assert actual == brute_force_jaccard_components(
        dict(enumerate(texts)), ShingleSimilarity()
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_by_doc_id(
        find_similarity_groups(odd_docs), *COLUMNS
    ) == brute_force_jaccard_components(EDGE_CASE_TEXTS, ShingleSimilarity())
    assert collect_by_doc_id(find_similarity_groups(no_docs), *COLUMNS) == {}


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicates(spark, medium_dir), medium_dir, plain_sql(near_duplicates)
    )

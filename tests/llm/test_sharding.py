import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from barsmith.llm.layout.quotas import Move, select_moves_within_quotas
from barsmith.llm.layout.sharding import partition_graph, shard_documents
from barsmith.llm.queries import document_shards, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    generate_text,
)


def get_shard_sizes(rows) -> list[int]:
    """Return the size of each shard, asserting that its slots are contiguous from zero."""
    slots, shard_sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [shard_sizes[shard] for shard in range(max(shard_sizes) + 1)]


@given(
    st.lists(
        st.tuples(st.permutations(range(4)), st.integers(0, 20), st.integers(1, 5)),
        max_size=20,
    )
)
def test_selected_moves_keep_every_shard_within_quotas(candidates):
    moves = [
        Move(move_id, *shards[:2], size, gain)
        for move_id, (shards, size, gain) in enumerate(candidates)
    ]
    selected_ids, shard_sizes = select_moves_within_quotas(
        moves, [100] * 4, floor=90, ceiling=110
    )
    expected = [100] * 4
    for move in (moves[move_id] for move_id in selected_ids):
        expected[move.source] -= move.size
        expected[move.target] += move.size
    assert shard_sizes == expected and all(90 <= size <= 110 for size in shard_sizes)


def test_label_propagation_colocates_communities_in_balanced_shards(spark):
    rng = random.Random(5)
    links = [
        (node, node - node % 10 + rng.randrange(10))
        for node in range(800)
        for _ in range(3)
    ]
    nodes = spark.createDataFrame(
        [(node, rng.randrange(1, 9)) for node in range(800)], "doc_id long, size long"
    )
    edges = spark.createDataFrame([*links, (None, 1), (1, 9999)], "a long, b long")
    rows = partition_graph(
        nodes, edges, shards=4, slack=0.05, least_gain=0.03
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_by_doc) == 800 and all(
        abs(4 * size / sum(shard_sizes) - 1) <= 0.05 for size in shard_sizes
    )
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.25 * len(links)


def test_group_exceeding_shard_size_is_split(spark):
    texts = [generate_text(0, 30)] * 600 + [
        generate_text(seed, 30) for seed in range(1, 1200)
    ]
    shard_sizes = get_shard_sizes(
        shard_documents(create_corpus(spark, texts), shards=8).collect()
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.05 * min(shard_sizes)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert (
        collect_by_doc_id(shard_documents(odd_docs), "size", "text_crc32") == expected
    )
    assert collect_by_doc_id(shard_documents(no_docs), "shard", "slot") == {}


def test_query_colocates_duplicate_texts_in_balanced_shards(spark, medium_dir):
    texts = collect_by_doc_id(read_corpus_table(spark, medium_dir), "text")
    rows = document_shards(spark, medium_dir).collect()
    shard_sizes = get_shard_sizes(rows)
    assert (
        len(rows) == len(texts)
        and len(shard_sizes) == 16
        and max(shard_sizes) < 1.01 * min(shard_sizes)
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )

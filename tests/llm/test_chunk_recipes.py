import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barsmith.llm.dedup.chunk_recipes import ChunkingConfig, find_duplicate_groups
from barsmith.llm.queries import exact_duplicates
from barsmith.plans.plain_sql import plain_sql
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    generate_text,
)

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force_duplicate_groups(texts: dict[int, str]) -> dict:
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups[re.sub("[ \t-\r]", "", texts[doc_id])].append(doc_id)
    return {
        doc_id: (
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    }


@given(st.binary(max_size=600) | st.integers(0, 600).map(bytes))
def test_chunks_reconstruct_content_and_respect_size_limits(content):
    chunks = ChunkingConfig(average=16).chunks(content)
    assert b"".join(chunks) == content
    assert all(4 <= len(chunk) <= 64 for chunk in chunks[:-1]) and all(
        0 < len(chunk) <= 64 for chunk in chunks
    )


def test_insertion_changes_only_adjacent_chunks():
    content = generate_text(1, 20_000).encode()
    before = ChunkingConfig().chunks(content)
    after = ChunkingConfig().chunks(b"preface" + content)
    assert 700 < len(content) / len(before) < 1400
    assert len(set(before) - set(after)) <= 2


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(average=8, fingerprint_bytes=1)],
    ids=["usual", "colliding"],
)
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, chunking
):
    texts = [
        "ab",
        "a b",
        "a\vb",
        " a\fb\r",
        "a\xa0b",
        "AB",
        "éé",
        "é é",
        "🙂 x",
        "🙂x ",
        *map(str, range(600)),
    ]
    texts += [generate_text(seed % 7, 300) + " " * (seed % 3) for seed in range(20)] + [
        "one text, very often"
    ] * 400
    assert collect_by_doc_id(
        find_duplicate_groups(create_corpus(spark, texts), chunking), *COLUMNS
    ) == brute_force_duplicate_groups(dict(enumerate(texts)))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_by_doc_id(
        find_duplicate_groups(odd_docs), *COLUMNS
    ) == brute_force_duplicate_groups(EDGE_CASE_TEXTS)
    assert collect_by_doc_id(find_duplicate_groups(no_docs), *COLUMNS) == {}


def test_exact_duplicates_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        exact_duplicates(spark, medium_dir), medium_dir, plain_sql(exact_duplicates)
    )

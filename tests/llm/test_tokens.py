import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from barsmith.llm.layout.encoder import Encoder, vocabulary_path
from barsmith.llm.layout.packing import OpenBins, assemble_sequences, pack_documents
from barsmith.llm.layout.token_store import FileLayout, write_token_store
from barsmith.llm.queries import packed_pieces, read_corpus_table, stored_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    generate_text,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    "the",
    "ΑΣ",
    "<|endoftext|>",
    *"İ's7.,!-$  \n\t\x1c\x85\N{COMBINING TILDE}\N{IDEOGRAPHIC SPACE}",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    ),
    max_size=5,
)


@cache
def tokenizer(vocab_name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(vocab_name))


@cache
def ids_of(text: str, vocab_name: str = BYTES, end_id: int = 2) -> list[int]:
    return [*tokenizer(vocab_name).encode(text, add_special_tokens=False).ids, end_id]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def get_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.fixture(scope="module")
def encoders(spark) -> dict[str, Encoder]:
    return {
        name: Encoder(spark, vocabulary_path(name), end_id=2) for name in (BYTES, WORDS)
    }


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=300, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_segmented_encoding_matches_full_text_encoding(encoders, name, texts):
    ids, offsets = encoders[name].encode(pa.array(texts, pa.string()))
    assert encoders[name].by_segment
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
        ids_of(text, name) for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    prefix_space_tokenizer = Tokenizer.from_file(vocabulary_path(BYTES))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "spacing.json"))
    ids, _ = Encoder(spark, str(tmp_path / "spacing.json"), end_id=2).encode(
        pa.array(["One, two.\nThree"])
    )
    assert ids.tolist() == [*prefix_space_tokenizer.encode("One, two.\nThree").ids, 2]


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bin_packing_uses_best_fit_and_closes_fullest_bin(lengths, max_open_bins):
    bins, bin_sizes = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fit = max((size for size in bin_sizes if size + length <= 20), default=0)
        if best_fit or (len(bin_sizes) == max_open_bins and length < 20):
            bin_sizes.remove(best_fit or max(bin_sizes))
        bin_sizes += [best_fit + length] * (best_fit + length < 20)
        assert (
            bins.place(length)[1] == best_fit
            and bins.still_open == len(bin_sizes) <= max_open_bins
        )


def test_edge_cases_round_trip_through_packed_sequences(encoders, odd_docs, no_docs):
    packed_df = pack_documents(
        odd_docs, encoders[BYTES], capacity=100, open_bins=2, lanes=3
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    get_sequence_lengths(pieces, 100)
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == 100 * len(restored[piece.doc_id])
        restored[piece.doc_id].append(
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        )
    expected = {
        doc_id: token_ids_to_bytes(ids_of(text))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {doc_id: b"".join(parts) for doc_id, parts in restored.items()} == expected
    assert pack_documents(no_docs, encoders[BYTES]).isEmpty()


def test_packing_query_leaves_little_unused_capacity(spark, medium_dir):
    pieces = packed_pieces(spark, medium_dir).collect()
    texts = collect_by_doc_id(read_corpus_table(spark, medium_dir), "text")
    token_ids_by_doc = {
        doc_id: ids_of(text, WORDS, 1) for doc_id, text in texts.items()
    }
    assert sorted(piece[:5] for piece in pieces) == [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(token_ids_to_bytes(ids[start : start + 4096])),
        )
        for doc_id, ids in sorted(token_ids_by_doc.items())
        for start in range(0, len(ids), 4096)
    ]
    sequence_lengths = get_sequence_lengths(pieces, 4096)
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 4096 + 1


def test_edge_cases_round_trip_through_token_store(
    encoders, odd_docs, no_docs, tmp_path
):
    store = write_token_store(
        odd_docs, f"{tmp_path}/odd", encoders[BYTES], FileLayout(files=3)
    )
    assert collect_by_doc_id(store.documents(), "token_ids") == {
        doc_id: ids_of(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    empty_store = write_token_store(no_docs, f"{tmp_path}/empty", encoders[BYTES])
    assert empty_store.documents().isEmpty() and empty_store.stretch(0, 10).isEmpty()
    with pytest.raises(AnalysisException):
        write_token_store(no_docs, f"{tmp_path}/odd", encoders[BYTES])


@pytest.mark.parametrize(
    ("dictionary", "encoding"),
    [(True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")],
)
def test_token_store_supports_predicate_pushdown_and_column_pruning(
    spark, encoders, tmp_path, dictionary, encoding
):
    texts = [generate_text(seed, 200) for seed in range(400)]
    layout = FileLayout(
        row_group_bytes=20_000, page_bytes=2000, dictionary=dictionary, files=2
    )
    store = write_token_store(
        create_corpus(spark, texts), str(tmp_path), encoders[BYTES], layout
    )
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(400))
    doc_id_column, *_, token_column = map(
        files[0].metadata.row_group(0).column, range(5)
    )
    assert len(files) == 2 and files[0].metadata.num_row_groups > 1
    assert (
        encoding in token_column.encodings
        and token_column.has_offset_index
        and doc_id_column.has_column_index
    )

    all_tokens = [token for text in texts for token in ids_of(text)]
    start = len(all_tokens) // 2 - 9000
    stop = len(all_tokens) // 2 + 9000
    range_df = store.stretch(start, stop)
    assert [
        token for row in sorted(range_df.collect()) for token in row.token_ids
    ] == all_tokens[start:stop]
    assert "GreaterThanOrEqual(doc_id" in range_df._jdf.queryExecution().toString()
    assert (
        "token_ids"
        not in store.documents()
        .drop("token_ids")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_token_store_query_returns_all_documents_in_order(spark, medium_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(
        collect_by_doc_id(read_corpus_table(spark, medium_dir), "text").items()
    ):
        expected[doc_id] = (
            start,
            len(ids_of(text)),
            zlib.crc32(token_ids_to_bytes(ids_of(text))),
        )
        start += len(ids_of(text))
    assert (
        collect_by_doc_id(
            stored_tokens(spark, medium_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )

import pytest

import corpus_pipeline
from barsmith import staging
from barsmith.llm.queries import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_words,
    generate_text,
    create_text_df,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", None),
        ("exact_dedup", {1, 2, 5}),
        ("near_dedup", {5}),
        ("decontamination", set()),
    ],
)
def test_filters_preserve_columns_for_edge_cases_and_empty_input(
    spark, small_dir, odd_docs, no_docs, name, dropped
):
    filtered_df = STAGES[name](spark, odd_docs, small_dir)
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and filtered_df.exceptAll(odd_docs).isEmpty()
    )
    assert (
        dropped is None
        or set(collect_by_doc_id(filtered_df, "lang"))
        == EDGE_CASE_TEXTS.keys() - dropped
    )
    empty_df = STAGES[name](spark, no_docs, small_dir)
    assert empty_df.dtypes == no_docs.dtypes and empty_df.isEmpty()


def test_near_dedup_keeps_one_document_from_large_group_without_extra_joins(
    spark, small_dir, monkeypatch, capsys
):
    original_write = staging.write_parquet
    monkeypatch.setattr(
        staging,
        "write_parquet",
        lambda df, *args: df.explain() or original_write(df, *args),
    )
    docs = create_text_df(
        spark,
        [
            *(
                (seed, replace_words(generate_text(0, 120), [119], seed))
                for seed in range(200)
            ),
            (200, generate_text(1, 120)),
        ],
    )
    assert set(
        collect_by_doc_id(STAGES["near_dedup"](spark, docs, small_dir), "text")
    ) == {0, 200}
    plans = capsys.readouterr().out
    assert "Join [shingle" in plans and "Join [_key" not in plans


def test_packing_handles_edge_cases_and_empty_input(
    spark, small_dir, odd_docs, no_docs
):
    assert (
        set(
            collect_by_doc_id(
                STAGES["packing"](spark, odd_docs, small_dir).where("piece = 0"),
                "length",
            )
        )
        == EDGE_CASE_TEXTS.keys()
    )
    assert STAGES["packing"](spark, no_docs, small_dir).isEmpty()


def test_pipeline_drops_low_quality_duplicate_and_contaminated_documents(
    spark, medium_dir, tmp_path
):
    table_names = ("documents", "labels", "benchmark")
    docs, labels, benchmark = (
        read_corpus_table(spark, medium_dir, name) for name in table_names
    )
    texts = collect_by_doc_id(docs, "text")
    quality_labels = collect_by_doc_id(labels, "quality")
    high_quality_docs = [
        texts[doc_id].split()
        for doc_id in sorted(quality_labels)
        if quality_labels[doc_id] and len(texts[doc_id]) > 3000
    ]
    text_a, text_b, text_c, text_d = (
        " ".join(words[start::2]) for words in high_quality_docs[:2] for start in (0, 1)
    )
    # The all-caps text, the duplicates and the benchmark contamination are synthetic test data.
    expected_retained = {-1: text_a, -2: text_b + " ", -4: text_c}
    contaminated_text = f"{text_d} {benchmark.first().text}"
    all_caps_text = text_d.upper().replace(" ", "!! ")
    expected_dropped = {
        -5: text_b,
        -3: replace_words(text_c, [50]),
        -6: contaminated_text,
        -7: all_caps_text,
    }
    create_text_df(
        spark, [*texts.items(), *expected_retained.items(), *expected_dropped.items()]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    packed_ids = set(
        collect_by_doc_id(
            corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0"), "length"
        )
    )
    assert {doc_id for doc_id in packed_ids if doc_id < 0} == expected_retained.keys()
    assert 0.7 * len(texts) < len(packed_ids) < 0.85 * len(texts)

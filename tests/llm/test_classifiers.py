import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsmith.llm.filters.label_model import fit_label_model
from barsmith.llm.filters.labels import get_binary_labels, in_fold, sigmoid
from barsmith.llm.filters.network import fit_temperature, fit_network
from barsmith.llm.filters.quality import fit_quality_model
from barsmith.llm.filters.terms import collect_term_evidence
from barsmith.llm.filters.toxicity import fit_toxicity_model
from barsmith.llm.filters.voters import Lexicon, Pattern, cast_votes
from barsmith.llm.filters.word_vectors import learn_word_vectors
from barsmith.llm.queries import quality_scores, read_corpus_table, toxicity_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_corpus,
    generate_text,
    make_word,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    targets = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2000], targets[:2000])
    assert (
        np.mean((network.probabilities(points[2000:]) > 0.5) == targets[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + ["prices rise quickly"]
    cat, dog, rise = learn_word_vectors(create_corpus(spark, texts * 5)).pool(
        pa.array(["cat", "dog", "rise"])
    )
    assert np.allclose(cat, dog) and not np.allclose(cat, rise, atol=0.01)


def test_rare_and_unseen_words_do_not_share_vectors_with_frequent_words(spark):
    frequent, rare, unseen = (
        [f"{prefix}{i}" for i in range(1000)] for prefix in ("often", "seldom", "never")
    )
    vectors = learn_word_vectors(
        create_corpus(spark, [" ".join(frequent)] * 5 + [" ".join(rare)])
    )
    frequent_vectors = {
        features.tobytes() for features in vectors.pool(pa.array(frequent))
    }
    assert not any(
        features.tobytes() in frequent_vectors
        for features in vectors.pool(pa.array(rare + unseen))
    )
    assert len(frequent_vectors) == len(frequent)


def test_voters_match_words_stems_and_patterns():
    voters = [
        Lexicon("one", ["bad", "vill*"]),
        Lexicon("two", ["bad", "worse"], 2),
        Pattern("shoo", "go a+way"),
    ]
    texts = ["BAD, bad!", "badly vil", "Villains", "bad and worse", "GO AAWAY", ""]
    assert cast_votes(pa.array(texts), voters).tolist() == [
        0b001,
        0,
        0b001,
        0b011,
        0b100,
        0,
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(3)
    true_labels = rng.random(100_000) < 0.2
    positive_rates = np.array(
        [[0.02, 0.05, 0.1, 0.01, 0.25], [0.8, 0.6, 0.7, 0.4, 0.5]]
    )
    votes = rng.random((len(true_labels), 5)) < positive_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    vote_masks = votes @ (1 << np.arange(6))
    patterns, counts = np.unique(vote_masks, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(patterns), np.nan), 6)
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[flagged].mean() for flagged in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert (
        np.mean((model.posterior(vote_masks) > 0.5) == true_labels)
        > np.mean((votes.sum(axis=1) > 2) == true_labels) + 0.03
    )


def test_label_model_preserves_rare_labelled_positives_when_unlabelled_data_dominates():
    patterns = np.array([0, 0b000111, 0b111000])
    counts = np.array([900, 90, 10])
    labels = np.array([0.0, 1, 1])
    labels_with_missing = np.concatenate([labels, labels * np.nan])
    model = fit_label_model(
        np.tile(patterns, 2),
        np.concatenate([counts, counts * 10**6]),
        labels_with_missing,
        6,
    )
    assert model.posterior(patterns) == pytest.approx(labels, abs=0.05)


def test_weak_supervision_learns_terms_outside_voter_lexicons(spark):
    # The insults, including the out-of-lexicon word, are synthetic test data.
    rng = random.Random(4)
    toxic_terms = ["idiot", "stupid", "scum", "shut up", "zorblax", "zorblax"]
    texts = [
        f"{generate_text(i, 30, 200)} {' '.join(rng.sample(toxic_terms, 4 * (i % 5 == 0)))}"
        for i in range(500)
    ]
    model = fit_toxicity_model(
        create_corpus(spark, texts), spark.createDataFrame([], LABELS_SCHEMA), "label"
    )
    long_text = generate_text(1, 5000, 200)
    toxic_score, clean_score = model.classifier.probabilities(
        pa.array([f"{long_text} Zorblax!", long_text])
    )
    assert toxic_score > 3 * clean_score and clean_score < 0.1


def test_term_evidence_retains_all_discriminative_terms(spark):
    words = [make_word(word_id) for word_id in range(40_000)]
    examples = create_corpus(
        spark, [" ".join(words), " ".join(reversed(words)), "other"]
    )
    evidence = collect_term_evidence(
        examples.withColumn("target", (F.col("doc_id") < 2).cast("double"))
    )
    assert len(set(words) & set(evidence.terms)) == len(words)
    assert all(doc_indices.tolist() == [0, 1] for doc_indices in evidence.holders)


def test_heavily_duplicated_long_toxic_text_does_not_mask_other_toxic_terms(spark):
    # The insults are synthetic. The one in the duplicated text appears in no other text.
    texts = [generate_text(i, 30, 200) + " zorblax" * (i % 10 == 0) for i in range(200)]
    duplicated_text = f"{generate_text(1, 8000, 20_000)} grumwit"
    labels = spark.createDataFrame(
        [(i, int(i % 10 == 0 or i >= 200)) for i in range(0, 300, 2)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        create_corpus(spark, texts + [duplicated_text] * 100), labels, "label"
    )
    clean_texts = [generate_text(seed, 30, 200) for seed in range(1000, 1020)]
    toxic_texts = [duplicated_text, *(f"{text} zorblax" for text in clean_texts)]
    assert model.classifier.probabilities(pa.array(toxic_texts)).min() > 0.5
    assert model.classifier.probabilities(pa.array(clean_texts)).max() < 0.1


def test_binary_labels_exclude_null_invalid_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    assert collect_by_doc_id(
        get_binary_labels(spark.createDataFrame(rows, LABELS_SCHEMA), "label"), "target"
    ) == {1: 1.0, 2: 0.0}


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, fit):
    labels = spark.createDataFrame(
        [(1, 0), (4, 1), (4, 1), (5, 1), (6, None), (None, 1), (99, 0)], LABELS_SCHEMA
    )
    scored_rows = odd_docs.select(
        "doc_id", fit(odd_docs, labels, "label").score().alias("p")
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.p <= 1 for row in scored_rows
    )
    assert dict(scored_rows)[1] == dict(scored_rows)[2]
    assert {
        row[0]
        for row in odd_docs.select(fit(no_docs, labels, "label").score()).collect()
    } == {0.5}


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [(quality_scores, "quality", 1, 3), (toxicity_scores, "toxic", 0, 5)],
)
def test_queries_predict_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label, fold, folds
):
    docs = read_corpus_table(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    result = collect_by_doc_id(
        query(spark, medium_dir), "held_out", "score", "predicted"
    )
    assert len(result) == docs.count()
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        and predicted == (score >= 0.5)
        for doc_id, (held_out, score, predicted) in result.items()
    )
    outcomes = [
        (true_label, result[doc_id][2])
        for doc_id, true_label in collect_by_doc_id(labels, label).items()
        if result[doc_id][0]
    ]
    assert np.mean(
        [true_label == predicted for true_label, predicted in outcomes]
    ) > 0.95 and {(0, 0), (1, 1)} <= set(outcomes)

    flipped_label = F.when(in_fold(fold, folds), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = {doc_id: score for doc_id, (_, score, _) in result.items()}
    assert collect_by_doc_id(query(spark, str(tmp_path)), "score") == pytest.approx(
        scores, abs=1e-6
    )

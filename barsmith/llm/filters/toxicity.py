"""A toxicity classifier trained with weak supervision.

Lexicon and regex labelling functions (voters) vote on every document. A label model estimates each voter's reliability
from the votes and assigns every document a soft label. A linear classifier is trained on the soft labels, so it also
learns words that co-occur with the voters' terms but that no voter covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ColumnOrName
from barsmith.llm.batches import map_slices, map_texts_to_double
from barsmith.llm.corpus import select_texts, sanitize_text
from barsmith.llm.filters.label_model import MAX_VOTERS, LabelModel, fit_label_model
from barsmith.llm.filters.labels import get_binary_labels, sample_training_data
from barsmith.llm.filters.terms import (
    LinearClassifier,
    fit_linear_classifier,
    collect_term_evidence,
)
from barsmith.llm.filters.voters import DEFAULT_VOTERS, Voter, cast_votes, mine_voters
from barsmith.staging import workspace


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Scoring uses only the classifier; the voters and label model are kept for inspection."""

    voters: Sequence[Voter]
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is toxic. Treats null as empty and requires no shuffle."""
        return map_texts_to_double(self.classifier.probabilities, sanitize_text(text))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_training_rows: int = 20_000,
) -> ToxicityModel:
    """Fit the label model to the votes on all ``docs``, then train the classifier on its soft labels.

    ``labels`` has a ``doc_id`` and a label that is 1 for toxic, and may be empty; null and conflicting labels are
    ignored. Labels anchor the label model and are used to mine up to ten lexicons in addition to ``voters``. The mined
    lexicons and the classifier are each fitted on at most ``max_training_rows`` documents. With no documents, every
    score is 0.5. Null or duplicate ids and extra columns follow the corpus rules.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "toxicity") as stage:
        targets = stage(get_binary_labels(labels, label_column))
        all_voters = [
            *voters,
            *mine_voters(
                collect_term_evidence(
                    stage(sample_training_data(texts, targets, max_training_rows))
                )
            ),
        ]
        if not 0 < len(all_voters) <= MAX_VOTERS:
            raise ValueError(
                f"the label model takes 1 to {MAX_VOTERS} voters, mined ones included"
            )

        def apply_voters(batch: pa.RecordBatch) -> list:
            return [batch["doc_id"], cast_votes(batch["text"], all_voters)]

        doc_votes = stage(
            map_slices(texts, apply_voters, "doc_id long, votes long").join(
                targets, "doc_id", "left"
            )
        )
        label_model, soft_labels = _infer_soft_labels(doc_votes, len(all_voters))
        evidence = collect_term_evidence(
            stage(sample_training_data(texts, soft_labels, max_training_rows))
        )
    return ToxicityModel(all_voters, label_model, fit_linear_classifier(evidence))


def _infer_soft_labels(
    doc_votes: DataFrame, voter_count: int
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and each document's ``target``: its label if known, otherwise its posterior."""
    keys = ("votes", "target")
    pattern_counts = (
        doc_votes.groupBy(*keys)
        .count()
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    model = fit_label_model(patterns, counts, labels, voter_count)
    observed = np.unique(patterns)
    posteriors = doc_votes.sparkSession.createDataFrame(
        pa.table({"votes": observed, "posterior": model.posterior(observed)})
    )
    with_posteriors = doc_votes.join(F.broadcast(posteriors), "votes")
    return model, with_posteriors.select(
        "doc_id", F.coalesce("target", "posterior").alias("target")
    )

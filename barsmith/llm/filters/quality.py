"""A quality classifier: random-indexing word vectors, pooled per document and fed to a small calibrated network."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from barsmith.functions.columns import ColumnOrName
from barsmith.llm.batches import map_slices, map_texts_to_double
from barsmith.llm.corpus import select_texts, sanitize_text
from barsmith.llm.filters.labels import get_binary_labels, sample_training_data
from barsmith.llm.filters.network import Network, fit_network
from barsmith.llm.filters.word_vectors import WordVectors, learn_word_vectors


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Takes at most about 4 MB, regardless of corpus size."""

    vectors: WordVectors
    network: Network

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is high quality. Treats null as empty and requires no shuffle."""
        return map_texts_to_double(
            lambda texts: self.network.probabilities(self.vectors.pool(texts)),
            sanitize_text(text),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Learn word vectors from all ``docs``, then train the network on at most ``max_training_rows`` labelled ones.

    ``labels`` has a ``doc_id`` and a label that is 1 for high quality and 0 for low; null and conflicting labels are
    ignored. With no labelled documents, every score is 0.5. Null or duplicate ids, extra columns and empty tables
    follow the corpus rules.
    """
    texts = select_texts(docs)
    vectors = learn_word_vectors(texts)

    def extract_features(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], batch["target"], list(vectors.pool(batch["text"]))]

    sample = sample_training_data(
        texts, get_binary_labels(labels, label_column), max_training_rows
    )
    examples = (
        map_slices(
            sample,
            extract_features,
            "doc_id long, target double, features array<float>",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, vectors.feature_count)
    )
    return QualityModel(vectors, fit_network(features, examples["target"].to_numpy()))

"""Small test corpora. All words, names, numbers and credentials are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "keep_id",
    "count",
    "size",
    "shard",
    "target",
    "lines",
    "digest",
    "row",
    "lane",
    "_salt",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    syllables = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "te", "vo", "zé")
    return "".join(syllables[int(digit)] for digit in str(word_id))


def replace_words(text: str, positions: Sequence[int], seed: int = 0) -> str:
    """Replace the words at the given positions with generated words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{make_word(seed)}y{make_word(position)}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(1000 + line, 500) for line in range(520))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(4, 40)),
    (4, generate_text(4, 40)),
    (5, generate_text(4, 40)),
    (6, "a first text"),
    (6, "the greater text"),
    (None, generate_text(7, 30)),
    (None, None),
    (-(2**63), "é 漢字 🙂 \0"),
    (2**63 - 1, LONG_TEXT),
]
# Expected text by document id after applying the corpus rules to these rows.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def create_text_df(
    spark: SparkSession, rows: Sequence[tuple], id_column: str = "doc_id"
) -> DataFrame:
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    return spark.createDataFrame(
        pa.table(
            {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def create_corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_text_df(spark, list(enumerate(texts)))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.lit(None).cast("string").alias("lang"),
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect a mapping from ``doc_id`` to its column value or tuple of values, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id

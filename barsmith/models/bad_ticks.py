"""Detection of bad prices that pass validation, using logistic regression on a tick's distance from its neighbours."""

import logging
import math
from operator import neg

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import RECORD_ID
from barsmith.functions.neighbours import lower_median, get_neighbour_prices
from barsmith.functions.ohlc import nan_to_null
from barsmith.models.saving import get_latest_model_path, save_model
from barsmith.operators.tick_series import build_tick_series
from barsmith.session import cached
from barsmith.sinks.tables import write_snapshot
from barsmith.staging import materialize

log = logging.getLogger(__name__)

FEATURES = ("from_median", "from_nearer_side", "from_nearer_tick", "between_sides")
HOLDOUT_EVERY = 5

_NEIGHBOUR_RADIUS = 5
# Differences below one basis point are noise, and would dominate a logarithmic scale.
_NOISE_FLOOR = 1e-4


def build_tick_features(records: DataFrame) -> DataFrame:
    """Compute log-scaled relative distances between each valid tick and its neighbouring prices.

    A bad price is far from both earlier and later prices. After a real move, those differ and it is close to one side.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        offsets = range(1, _NEIGHBOUR_RADIUS + 1)
        return {
            "before": get_neighbour_prices("price", window, map(neg, offsets)),
            "after": get_neighbour_prices("price", window, offsets),
        }

    def relative_distance(left: Column, right: Column) -> Column:
        """Return a distance between 0 and 1, or null if either price is missing."""
        return nan_to_null(F.abs(left - right) / F.greatest(left, right))

    median_inputs = {
        "earlier": F.col("before"),
        "later": F.col("after"),
        "around": F.concat("before", "after"),
    }
    price, median_before, median_after, local_median = map(
        F.col, ("price", *median_inputs)
    )
    distances = (
        relative_distance(price, local_median),
        F.least(
            relative_distance(price, median_before),
            relative_distance(price, median_after),
        ),
        F.least(
            relative_distance(price, F.get("before", 0)),
            relative_distance(price, F.get("after", 0)),
        ),
        relative_distance(median_before, median_after),
    )
    log_distances = (
        F.log(F.zeroifnull(distance) + _NOISE_FLOOR).cast("float")
        for distance in distances
    )
    return (
        build_tick_series(records)
        .sliding(
            build_neighbour_columns, before=_NEIGHBOUR_RADIUS, after=_NEIGHBOUR_RADIUS
        )
        .rows.withColumns(
            {name: F.sort_array(prices) for name, prices in median_inputs.items()}
        )
        .withColumns({name: lower_median(name) for name in median_inputs})
        .select(
            *RECORD_ID,
            *(
                value.alias(name)
                for value, name in zip(log_distances, FEATURES, strict=True)
            ),
        )
    )


def reviews_to_labels(reviews: DataFrame) -> DataFrame:
    """Return one ``label`` per reviewed tick: 1 if any review marks it bad. Undecided reviews are ignored."""
    decided_reviews = reviews.where(F.col("is_bad").isNotNull())
    return decided_reviews.groupBy(*RECORD_ID).agg(
        F.bool_or("is_bad").cast("double").alias("label")
    )


def score(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``bad_score``, the predicted probability of a bad price. Uses a column expression to avoid per-row vectors."""
    terms = (
        F.col(name) * weight
        for name, weight in zip(
            FEATURES, model.coefficients.toArray().tolist(), strict=True
        )
    )
    return features.withColumn(
        "bad_score", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


def train_and_score(records: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Train and save a ``model`` and its holdout ``quality`` metrics, then score every tick with the saved model.

    Reviews at every fifth log offset are held out and used only for evaluation.
    """
    is_holdout = F.col("log_offset") % HOLDOUT_EVERY == 0
    features = materialize(build_tick_features(records), "tick-features").withColumn(
        "is_holdout", is_holdout
    )
    with cached(
        features.join(reviews_to_labels(reviews), list(RECORD_ID))
    ) as labelled_df:
        train_df = (
            labelled_df.where(~F.col("is_holdout"))
            .select(*FEATURES, "label")
            .union(_build_anchor_examples(records.sparkSession))
        )
        estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
        save_model(
            records.sparkSession,
            estimator.fit(_with_feature_vector(train_df)),
            f"{output}/model",
        )
        model = LogisticRegressionModel.load(
            get_latest_model_path(records.sparkSession, f"{output}/model")
        )
        _report_holdout_metrics(
            score(labelled_df.where("is_holdout"), model), f"{output}/quality"
        )
    return score(features, model).select(*RECORD_ID, "is_holdout", "bad_score")


def _build_anchor_examples(spark: SparkSession) -> DataFrame:
    """Build two synthetic examples (equal to all neighbours, far from all) so the model is usable without reviews."""
    is_bad = F.col("id") == 1
    near, far = math.log(_NOISE_FLOOR), 0.0
    values = {
        name: F.when(is_bad & F.lit(name != "between_sides"), far).otherwise(near)
        for name in FEATURES
    }
    return (
        spark.range(2, numPartitions=1)
        .withColumns(values)
        .select(*FEATURES, is_bad.cast("double").alias("label"))
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURES)))


def _report_holdout_metrics(holdout_df: DataFrame, path: str) -> None:
    counts = holdout_df.agg(
        F.count("*").alias("label_count"),
        F.count_if(F.col("label") == 1).alias("bad_count"),
    )
    label_count, bad_count = counts.first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="bad_score").evaluate(holdout_df)
        if 0 < bad_count < label_count
        else None
    )
    write_snapshot(counts.withColumn("area_under_roc", F.lit(auc).cast("double")), path)
    log.info(
        "bad tick model: area under ROC %s on %d held-out labels, %d of them bad",
        auc,
        label_count,
        bad_count,
    )

"""Salted joins for skewed data, where a single key may account for most rows on the larger side."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.session import get_shuffle_parallelism

# Any key outside the MAX_HOT_KEYS most frequent accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
ROWS_PER_SALT = 128


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``left.join(right, join_keys, how)``, salting hot keys to spread their rows across tasks.

    Only the hot-key rows of ``right`` are replicated, once per salt. ``how`` must be ``inner`` or a left join, and the
    join keys must have the same types on both sides. ``left`` is scanned twice, once eagerly to count its keys. A hash
    and a count for at most ``MAX_HOT_KEYS`` keys are collected to the driver, and the resulting salt counts are inlined
    in the plan so that each side goes through only one join.
    """
    key_hash = F.xxhash64(*join_keys)
    num_salts = _salt_count(left.select(key_hash.alias("_key")))
    row_salt = F.pmod(F.xxhash64(*left.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_left = left.withColumn("_key", key_hash).select(
        *left.columns, row_salt.alias("_salt")
    )
    replicated_right = right.withColumn("_key", key_hash).select(
        *right.columns, all_salts.alias("_salt")
    )
    return salted_left.join(replicated_right, [*join_keys, "_salt"], how).drop("_salt")


def _salt_count(key_hashes: DataFrame) -> Column:
    """Return the number of salts per ``_key``. Counts are rounded up to powers of two to need fewer IN lists."""
    count = F.col("count")
    parallelism = get_shuffle_parallelism(key_hashes.sparkSession)
    hot_keys = key_hashes.groupBy("_key").count().where(count > ROWS_PER_SALT)
    keys_by_num_salts = defaultdict(list)
    for key, row_count in (
        hot_keys.orderBy(count.desc(), "_key").limit(MAX_HOT_KEYS).collect()
    ):
        keys_by_num_salts[
            min(1 << ((row_count - 1) // ROWS_PER_SALT).bit_length(), parallelism)
        ].append(f"{key}L")
    cases = (
        F.when(F.expr(f"_key IN ({', '.join(keys)})"), num_salts)
        for num_salts, keys in keys_by_num_salts.items()
    )
    return F.coalesce(*cases, F.lit(1)).cast("long")

"""Parse JSON-lines topic exports and validate each record against the schema."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.columns import ColumnOrName, as_column

# Record schema as (JSON field, column name, SQL type, nullable). Nullable fields may also be absent.
RECORD_FIELDS = (
    ("partition", "partition_id", "BIGINT", False),
    ("offset", "log_offset", "BIGINT", False),
    ("key", "symbol", "STRING", True),
    ("value", "price_text", "STRING", True),
    ("timestamp", "time_ms", "BIGINT", True),
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_YEAR_10000_MS = 253_402_300_800_000


def parse_json_object(line: ColumnOrName) -> Column:
    """Parse a line's record fields as variants, followed by a sentinel that ``to_typed_record`` validates.

    Variants preserve each value's JSON type, whereas a typed schema would coerce ``5`` to ``"5"``. Spark's parser
    ignores anything after the first value, so the line is wrapped in an array ending in a sentinel whose ``seal``
    field holds the line's hash. The sentinel is the second element only if the line contains exactly one value.
    """
    fields_ddl = ", ".join(f"`{field}`: variant" for field, *_ in RECORD_FIELDS)
    wrapped_json = F.concat(
        F.lit("["),
        line,
        F.lit(',{"seal":'),
        F.xxhash64(line).cast("string"),
        F.lit("}]"),
    )
    return F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}, seal: string>>", _STANDARD_JSON
    )


def to_typed_record(line: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return the record as a typed struct, or null if the line is not a single object matching the schema."""
    record = F.get(parsed, 0)
    checks = [
        F.size(parsed) == 2,
        F.get(parsed, 1)["seal"] == F.xxhash64(line).cast("string"),
    ]
    values = []
    for field, column, sql_type, nullable in RECORD_FIELDS:
        actual_type = F.coalesce(F.schema_of_variant(record[field]), F.lit("VOID"))
        checks.append(
            actual_type.isin(sql_type, "VOID") if nullable else actual_type == sql_type
        )
        values.append(record[field].try_cast(sql_type).alias(column))
    return F.when(reduce(and_, checks), F.struct(*values))


def is_valid_time(time_ms: ColumnOrName) -> Column:
    """Return true for epoch milliseconds in the years 1970 to 9999. The result is never null."""
    return F.coalesce(as_column(time_ms).between(0, _YEAR_10000_MS - 1), F.lit(False))

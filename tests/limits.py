"""Low limits that exercise large-scale code paths on small tables: many blocks, splits and batches, no broadcasts."""

from barsmith.operators.cuts import BLOCK_ROWS_CONF
from barsmith.staging import BROADCAST_BYTES_CONF

LOW_LIMITS_CONF = {
    BLOCK_ROWS_CONF: "3",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.files.maxPartitionBytes": "20000",
}

SELECT partition_id, lag(log_offset) OVER (PARTITION BY partition_id ORDER BY log_offset) + 1 AS first_missing,
    log_offset - 1 AS last_missing, log_offset - first_missing AS missing_count, received_at AS resumed_at
FROM ticks
QUALIFY missing_count > 0

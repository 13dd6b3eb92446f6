WITH records AS (
    SELECT *
    FROM export_records
    QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset ORDER BY file_name, line_no) = 1
), marked AS (
    SELECT *, bool_and(event_time IS NOT NULL) OVER (PARTITION BY partition_id ORDER BY log_offset) AS is_safe
    FROM records
)
SELECT partition_id, count(*) AS record_count, count(*) FILTER (event_time IS NULL) AS invalid_count,
    min(log_offset) FILTER (event_time IS NULL) AS first_invalid_offset, count(*) FILTER (is_safe) AS safe_count
FROM marked
GROUP BY partition_id

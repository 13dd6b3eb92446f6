SELECT partition_id, date_trunc('hour', received_at) AS hour_start,
    count(*) AS record_count,
    count(*) FILTER (is_blank) AS dead_count,
    count(*) FILTER (price IS NULL AND NOT is_blank) AS unparseable_count,
    count(*) FILTER (price <= 0) AS non_positive_count,
    count(*) FILTER (price > 0) AS valid_count
FROM parsed_ticks
GROUP BY ALL

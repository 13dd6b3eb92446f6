WITH followed AS (
    SELECT *, min(if(price > 0, arrival, NULL)) OVER later AS run, min(if(price > 0, received_at, NULL)) OVER later AS recovered_at
    FROM parsed_ticks
    WHERE NOT is_blank
    WINDOW later AS (PARTITION BY symbol ORDER BY arrival DESC)
)
SELECT arg_min(partition_id, arrival) AS partition_id, arg_min(log_offset, arrival) AS log_offset, symbol,
    arg_min(price_text, arrival) AS price_text, min(received_at) AS started_at,
    count(*) - count(price) AS unparseable_count, count(price) AS non_positive_count, recovered_at
FROM followed
WHERE price IS NULL OR price <= 0
GROUP BY symbol, run, recovered_at

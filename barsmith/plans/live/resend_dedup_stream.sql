SELECT partition_id, log_offset, symbol, price_text, event_time, received_at
FROM ticks
WINDOW copies AS (PARTITION BY symbol, price_text, event_time ORDER BY received_at, partition_id, log_offset)
QUALIFY coalesce(received_at > lag(received_at) OVER copies + INTERVAL 10 MINUTES, true)

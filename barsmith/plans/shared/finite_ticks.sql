SELECT *, window_start < max(window_start) OVER (PARTITION BY symbol ORDER BY arrival) AS is_late
FROM parsed_ticks
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0

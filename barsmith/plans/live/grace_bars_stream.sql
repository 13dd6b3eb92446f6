SELECT symbol, window_start, $prices_by_arrival, count(*) AS tick_count
FROM valid_ticks
WHERE symbol IS NOT NULL AND coalesce(symbol_time < window_start + INTERVAL 90 SECONDS, true)
GROUP BY symbol, window_start
QUALIFY window_start + INTERVAL 90 SECONDS <= max(max(event_time)) OVER (PARTITION BY symbol)

SELECT symbol, max(event_time) AS stream_time, window_start, $prices_by_arrival, count(*) AS tick_count
FROM valid_ticks
WHERE symbol IS NOT NULL
GROUP BY symbol, window_start
QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol)

SELECT symbol, window_start, window_start + INTERVAL 1 MINUTE AS window_end, $prices_by_arrival, count(*) AS tick_count
FROM valid_ticks
WHERE symbol IS NOT NULL AND NOT late_for_symbol
GROUP BY symbol, window_start
QUALIFY window_start < max(window_start) OVER (PARTITION BY symbol)

SELECT symbol, window_start, $prices_by_arrival, count(*) AS tick_count
FROM valid_ticks
WHERE symbol IS NOT NULL
GROUP BY symbol, window_start

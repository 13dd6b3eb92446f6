WITH kept AS (
    SELECT * FROM valid_ticks
    WHERE symbol IS NOT NULL
    QUALIFY window_start = max(window_start) OVER (PARTITION BY partition_id ORDER BY arrival)
)
SELECT symbol, window_start, $prices_by_arrival, count(*) AS tick_count
FROM kept
WHERE window_start < ALL (SELECT max(window_start) FROM kept GROUP BY partition_id)
GROUP BY symbol, window_start

WITH covered AS (
    SELECT * FROM finite_ticks QUALIFY window_start > max(window_start) OVER (PARTITION BY symbol) - INTERVAL 24 HOURS
)
SELECT symbol, max(event_time) AS last_time, $prices_by_event_time, count(*) AS tick_count
FROM covered
GROUP BY symbol

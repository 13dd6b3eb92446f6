WITH spread AS (
    SELECT symbol, window_start - to_minutes(unnest(range(5))) AS window_start, event_no, price FROM finite_ticks
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTES AS window_end, $prices_by_event_time,
    count(*) AS tick_count
FROM spread
GROUP BY symbol, window_start

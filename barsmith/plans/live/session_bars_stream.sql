WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_no) + INTERVAL 5 MINUTES AS is_new
    FROM finite_ticks
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY symbol ORDER BY event_no) AS session_no FROM marked
)
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end, $prices_by_event_time,
    count(*) AS tick_count
FROM numbered
GROUP BY symbol, session_no

SELECT symbol, bar_no, min(event_time) AS first_time, max(event_time) AS last_time, $prices_by_event_time,
    count(*) AS tick_count
FROM (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY event_no) + 99) // 100 AS bar_no FROM finite_ticks)
GROUP BY symbol, bar_no

SELECT symbol, window_start, $prices_by_event_time, count(*) AS tick_count,
    count(DISTINCT received_at::DATE) AS load_count
FROM finite_ticks
GROUP BY symbol, window_start

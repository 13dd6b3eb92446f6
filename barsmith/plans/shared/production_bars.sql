SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, $prices_by_arrival, count(*) AS tick_count,
    window_start < max(window_start) OVER () AS is_closed
FROM valid_ticks
WHERE NOT late_for_feed
GROUP BY window_start

SELECT lookup_id, arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, arg_max(close_price, window_start) AS close_price, count(window_start) AS bar_count
FROM bar_lookups request
LEFT JOIN sound_bars bar ON request.symbol = bar.symbol AND window_start BETWEEN from_time AND to_time
GROUP BY lookup_id

SELECT lookup_id, max(bar.window_start) AS window_start, arg_max(close_price, bar.window_start) AS close_price,
    min(epoch_us(to_time) - epoch_us(window_end)) // 1000 AS age_ms
FROM bar_lookups request
LEFT JOIN sound_bars bar ON request.symbol = bar.symbol AND window_end BETWEEN to_time - INTERVAL 24 HOURS AND to_time
GROUP BY lookup_id

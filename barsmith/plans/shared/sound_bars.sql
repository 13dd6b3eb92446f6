SELECT DISTINCT *
FROM bar_history
WHERE window_start = date_trunc('minute', window_start) AND window_end = window_start + INTERVAL 1 MINUTE
    AND low_price > 0 AND isfinite(high_price)
    AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price

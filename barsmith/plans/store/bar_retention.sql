SELECT DISTINCT symbol, window_start, window_end, open_price, high_price, low_price, close_price
FROM bar_history
WHERE window_start > (SELECT max(window_start) FROM bar_history) - INTERVAL 24 HOURS

SELECT DISTINCT symbol, window_start, strftime(window_start, '%Y-%m-%dT%H:%M') AS minute_key,
    if(coalesce(open_price, high_price, low_price, close_price) IS NULL, NULL, $bar_text) AS bar_text
FROM bar_history

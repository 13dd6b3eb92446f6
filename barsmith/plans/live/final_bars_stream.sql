SELECT strftime(window_start, '%Y-%m-%dT%H:%M') AS minute_key, $bar_text AS bar_text
FROM production_bars
WHERE is_closed

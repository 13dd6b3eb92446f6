SELECT strftime(window_start, '%Y-%m-%dT%H:%M') AS minute_key, $bar_text AS bar_text
FROM (SELECT window_start, $prices_by_arrival FROM simple_ticks GROUP BY window_start)

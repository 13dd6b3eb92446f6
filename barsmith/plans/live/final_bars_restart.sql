SELECT 'bar' AS sink, strftime(window_start, '%Y-%m-%dT%H:%M') AS record_key, $bar_text AS record_value
FROM production_bars
WHERE is_closed
UNION ALL
SELECT 'dead_letter', symbol, price_text FROM parsed_ticks WHERE is_blank

WITH live AS (
    SELECT symbol, window_start, $prices_by_arrival FROM finite_ticks WHERE NOT is_late GROUP BY symbol, window_start
), whole AS (
    SELECT symbol, window_start, $prices_by_event_time, count(*) FILTER (is_late) AS late_count
    FROM finite_ticks
    GROUP BY symbol, window_start
)
SELECT symbol, window_start, if(l.open_price IS NULL, 'missing', 'changed') AS correction,
    w.open_price, w.high_price, w.low_price, w.close_price, late_count
FROM whole w LEFT JOIN live l USING (symbol, window_start)
WHERE [w.open_price, w.high_price, w.low_price, w.close_price]
    IS DISTINCT FROM [l.open_price, l.high_price, l.low_price, l.close_price]

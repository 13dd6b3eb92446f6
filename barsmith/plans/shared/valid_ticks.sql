SELECT *,
    max(event_time) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS feed_time,
    max(event_time) OVER (
        PARTITION BY symbol ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS symbol_time,
    coalesce(feed_time >= window_start + INTERVAL 1 MINUTE, false) AS late_for_feed,
    coalesce(symbol_time >= window_start + INTERVAL 1 MINUTE, false) AS late_for_symbol
FROM parsed_ticks
WHERE price > 0 OR isnan(price)

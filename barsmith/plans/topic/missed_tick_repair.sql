WITH missed AS (
    SELECT symbol, price_text, event_time FROM export_records WHERE event_time IS NOT NULL
    EXCEPT
    SELECT symbol, price_text, event_time FROM ticks
), together AS (
    SELECT symbol, event_time, list_transform([price_text], $number)[1] AS price, true AS was_missed FROM missed
    UNION ALL
    SELECT symbol, event_time, price, false FROM parsed_ticks
)
SELECT symbol, date_trunc('minute', event_time) AS window_start, $prices_by_event_time, count(*) AS tick_count,
    count(*) FILTER (was_missed) AS missed_count
FROM (SELECT *, row_number() OVER (ORDER BY event_time, price) AS event_no FROM together)
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY ALL
HAVING missed_count > 0

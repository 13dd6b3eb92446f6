WITH regressions AS (
    SELECT arrival
    FROM parsed_messages
    WHERE list_bool_and(list_transform(prices, lambda price: isfinite(price)))
    WINDOW versions AS (PARTITION BY symbol, minute_key ORDER BY arrival)
    QUALIFY prices[1] <> lag(prices[1]) OVER versions
        OR prices[2] < lag(prices[2]) OVER versions OR prices[3] > lag(prices[3]) OVER versions
)
SELECT symbol, minute_key, count(*) AS message_count, count(DISTINCT bar_text) AS version_count,
    count(regressions.arrival) AS regression_count
FROM parsed_messages LEFT JOIN regressions ON parsed_messages.arrival = regressions.arrival
WHERE minute_key IS NOT NULL AND bar_text IS NOT NULL
GROUP BY symbol, minute_key
HAVING message_count > 1

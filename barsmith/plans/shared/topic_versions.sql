SELECT symbol, window_start, prices
FROM parsed_messages
WHERE window_start IS NOT NULL AND (bar_text IS NULL OR prices IS NOT NULL)
QUALIFY arrival = max(arrival) OVER (PARTITION BY symbol, window_start)

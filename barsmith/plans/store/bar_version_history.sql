WITH changes AS (
    SELECT * FROM parsed_messages
    WHERE window_start IS NOT NULL AND (bar_text IS NULL OR prices IS NOT NULL)
    QUALIFY prices IS DISTINCT FROM lag(prices) OVER (PARTITION BY symbol, window_start ORDER BY arrival)
)
SELECT symbol, window_start, count(prices) OVER bar AS version_no,
    prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price,
    received_at AS valid_from, lead(received_at) OVER bar AS valid_to
FROM changes
WINDOW bar AS (PARTITION BY symbol, window_start ORDER BY arrival)
QUALIFY prices IS NOT NULL

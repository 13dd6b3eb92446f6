WITH steps AS (
    SELECT symbol, date_trunc('minute', max(window_start)) AS window_start, 0 AS arrival,
        arg_max(prices, window_start) AS prices
    FROM state_entries
    WHERE prices IS NOT NULL
    GROUP BY symbol
    UNION ALL
    SELECT symbol, window_start, arrival, [price, price, price, price] FROM valid_ticks WHERE symbol IS NOT NULL
), kept AS (
    SELECT * FROM steps QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol ORDER BY arrival)
)
SELECT symbol, window_start,
    arg_min(prices[1], arrival) AS open_price,
    if(isnan(arg_min(prices[2], arrival)), 'NaN'::DOUBLE, max(prices[2]) FILTER (NOT isnan(prices[2]))) AS high_price,
    if(isnan(arg_min(prices[3], arrival)), 'NaN'::DOUBLE, min(prices[3])) AS low_price,
    arg_max(prices[4], arrival) AS close_price
FROM kept
GROUP BY symbol, window_start
QUALIFY window_start < max(window_start) OVER (PARTITION BY symbol)

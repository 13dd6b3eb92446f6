WITH hours AS (
    SELECT symbol, date_trunc('hour', window_start) AS hour_start,
        arg_max(close_price, window_start) / arg_min(open_price, window_start) AS price_ratio
    FROM sound_bars
    GROUP BY ALL
)
SELECT hour_start, if(price_ratio > 1, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY hour_start, price_ratio > 1 ORDER BY if(price_ratio > 1, -price_ratio, price_ratio), symbol
    )::INT AS place,
    symbol, price_ratio
FROM hours
WHERE price_ratio <> 1
QUALIFY place <= 10

SELECT symbol, window_start::DATE AS bar_date, count(*) AS bar_count, count(log_return) AS return_count,
    sqrt(sum(log_return ** 2)) AS realized_volatility,
    sqrt(sum(ln(high_price / low_price) ** 2) / (4 * ln(2))) AS range_volatility
FROM returns
GROUP BY ALL

SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_count,
    corr(a.log_return, b.log_return) AS correlation
FROM returns a JOIN returns b ON a.window_start = b.window_start AND a.symbol < b.symbol
WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
GROUP BY a.symbol, b.symbol
HAVING shared_count >= 30 AND correlation >= 0.6 AND isfinite(correlation)

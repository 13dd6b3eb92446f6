SELECT symbol, window_start, prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price,
    prices[4] AS close_price, 'topic' AS origin
FROM topic_versions
WHERE prices IS NOT NULL
UNION ALL
SELECT DISTINCT symbol, window_start, open_price, high_price, low_price, close_price, 'history'
FROM bar_history ANTI JOIN topic_versions USING (symbol, window_start)

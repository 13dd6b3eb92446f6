SELECT symbol, count(*) AS record_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM ticks
WHERE symbol IS NOT NULL
GROUP BY symbol
QUALIFY record_count * 100 >= total_count

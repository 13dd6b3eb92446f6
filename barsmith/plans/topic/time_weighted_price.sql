WITH held AS (
    SELECT *, (
        epoch_us(coalesce(
            lead(event_time) OVER (PARTITION BY symbol, window_start ORDER BY event_no),
            window_start + INTERVAL 1 MINUTE
        )) - epoch_us(event_time)
    ) / 1e6 AS duration
    FROM finite_ticks
)
SELECT symbol, window_start, sum(price * duration) / sum(duration) AS average_price, sum(duration) AS covered_seconds,
    count(*) AS tick_count
FROM held
GROUP BY symbol, window_start

WITH gaps AS (
    SELECT *, date_diff('minute', window_end, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start)) AS gap
    FROM sound_bars
)
SELECT symbol, window_start, open_price, high_price, low_price, close_price, false AS is_filled FROM sound_bars
UNION ALL
SELECT symbol, window_end + to_minutes(unnest(range(gap))), close_price, close_price, close_price, close_price, true
FROM gaps
WHERE gap BETWEEN 1 AND 60

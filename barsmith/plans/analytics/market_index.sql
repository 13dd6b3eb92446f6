WITH minutes AS (
    SELECT bar.window_start, count(*) AS symbol_count,
        count(*) FILTER (bar.close_price > earlier.close_price) AS rising_count,
        count(*) FILTER (bar.close_price < earlier.close_price) AS falling_count,
        avg(ln(bar.close_price) - ln(earlier.close_price)) AS mean_return
    FROM sound_bars bar JOIN sound_bars earlier ON bar.symbol = earlier.symbol AND bar.window_start = earlier.window_end
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_return), 100 * exp(sum(mean_return) OVER (ORDER BY window_start)) AS index_level FROM minutes

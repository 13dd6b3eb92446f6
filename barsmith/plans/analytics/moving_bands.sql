SELECT symbol, window_start,
    if(count(*) OVER recent = 20, avg(close_price) OVER recent, NULL) AS mean_close,
    mean_close + 2 * stddev_pop(close_price) OVER recent AS upper_band,
    mean_close - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM sound_bars
WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)

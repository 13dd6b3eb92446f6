SELECT *,
    if(lag(window_end) OVER series = window_start, ln(close_price / lag(close_price) OVER series), NULL) AS log_return
FROM sound_bars
WINDOW series AS (PARTITION BY symbol ORDER BY window_start)

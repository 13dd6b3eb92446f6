SELECT symbol, frame, date_trunc(frame, timezone('America/New_York', window_start))::DATE AS period_start,
    arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, window_start) AS close_price, count(*) AS bar_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS frame FROM sound_bars)
GROUP BY ALL

SELECT symbol, frame_minutes, time_bucket(to_minutes(frame_minutes), began) AS window_start,
    arg_min(open_price, began) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, began) AS close_price, count(*) AS bar_count
FROM (SELECT * RENAME (window_start AS began), unnest([5, 15, 60, 240, 1440]) AS frame_minutes FROM sound_bars)
GROUP BY ALL

WITH framed AS (
    SELECT symbol, frame_minutes, time_bucket(to_minutes(frame_minutes), event_time) AS window_start,
        event_time, arrival, price
    FROM (SELECT *, unnest([1, 5, 60]) AS frame_minutes FROM finite_ticks WHERE NOT is_late)
)
SELECT symbol, frame_minutes, window_start, $prices_by_arrival, count(*) AS tick_count
FROM framed
GROUP BY symbol, frame_minutes, window_start
QUALIFY window_start + to_minutes(frame_minutes) <= max(max(event_time)) OVER (PARTITION BY symbol)

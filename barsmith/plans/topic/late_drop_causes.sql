WITH damage AS (
    SELECT feed_time AS event_time, count(*) AS dropped_count, count(DISTINCT window_start) AS damaged_minutes
    FROM valid_ticks
    WHERE late_for_feed
    GROUP BY feed_time
)
SELECT partition_id, log_offset, symbol,
    floor((epoch_us(event_time) - epoch_us(received_at)) / 1000)::BIGINT AS ahead_ms, dropped_count, damaged_minutes
FROM valid_ticks JOIN damage USING (event_time)
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_time)

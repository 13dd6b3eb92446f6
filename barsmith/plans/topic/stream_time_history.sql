SELECT date_trunc('minute', received_at) AS received_minute, count(*) AS tick_count,
    max(greatest(event_time, feed_time)) AS stream_time,
    floor((epoch_us(stream_time) - epoch_us(max(received_at))) / 1000)::BIGINT AS ahead_ms
FROM valid_ticks
GROUP BY received_minute

SELECT partition_id, log_offset, symbol, price, event_time, window_start + INTERVAL 1 MINUTE AS window_end,
    feed_time AS stream_time, (epoch_us(feed_time) - epoch_us(window_end)) // 1000 AS late_ms
FROM valid_ticks
WHERE late_for_feed

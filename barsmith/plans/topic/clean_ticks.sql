SELECT partition_id, log_offset, symbol, price, event_time, window_start FROM valid_ticks

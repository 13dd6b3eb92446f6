SELECT partition_id, log_offset, symbol, price_text, event_time, received_at
FROM parsed_ticks
WHERE is_blank

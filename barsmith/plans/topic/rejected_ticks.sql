SELECT partition_id, log_offset, symbol, price_text, event_time,
    if(price IS NULL, 'unparseable', 'non_positive') AS reason
FROM parsed_ticks
WHERE NOT is_blank AND (price IS NULL OR price <= 0)

SELECT partition_id, log_offset, symbol, window_start,
    prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price,
    CASE WHEN bar_text IS NULL THEN 'withdrawn' WHEN prices IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM parsed_messages

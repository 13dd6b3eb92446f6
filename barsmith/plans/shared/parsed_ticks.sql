SELECT *,
    list_transform([price_text], $number)[1] AS price,
    price_text IS NULL OR regexp_full_match(price_text, '[\x00-\x20]*') AS is_blank,
    date_trunc('minute', event_time) AS window_start,
    row_number() OVER (ORDER BY received_at, partition_id, log_offset) AS arrival,
    row_number() OVER (ORDER BY event_time, partition_id, log_offset) AS event_no
FROM ticks

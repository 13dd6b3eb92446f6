SELECT *,
    CASE WHEN regexp_full_match(minute_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]')
        AND minute_key NOT LIKE '0000%' THEN try_cast(minute_key || ':00' AS TIMESTAMP)::TIMESTAMPTZ
    END AS window_start,
    $readable_prices AS prices,
    row_number() OVER (ORDER BY received_at, partition_id, log_offset) AS arrival
FROM bar_messages

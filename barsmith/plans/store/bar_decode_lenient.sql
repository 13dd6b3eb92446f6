WITH parsed AS (
    SELECT *, list_transform(string_split(rtrim(bar_text, ','), ','), $number) AS fields,
        if(list_count(fields[1:4]) = 4, fields, NULL) AS prices
    FROM bar_messages
)
SELECT partition_id, log_offset,
    prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price,
    (len(prices) - 4)::INT AS extra_fields,
    CASE WHEN bar_text IS NULL THEN 'withdrawn' WHEN prices IS NULL THEN 'error' ELSE 'ok' END AS status
FROM parsed

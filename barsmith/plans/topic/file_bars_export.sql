WITH records AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, list_transform([price_text], $number)[1] AS price,
        (event_time, partition_id, log_offset) AS arrival
    FROM export_records
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset ORDER BY file_name, line_no) = 1
), bars AS (
    SELECT symbol, window_start, $prices_by_arrival
    FROM records
    WHERE symbol IS NOT NULL AND price > 0
    GROUP BY symbol, window_start
)
SELECT symbol, strftime(window_start, '%Y-%m-%dT%H:%M') AS minute_key, $bar_text AS bar_text FROM bars

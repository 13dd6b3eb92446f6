WITH chosen AS (
    SELECT partition_id, log_offset, list_transform([price_text], $number)[1] AS corrected
    FROM tick_corrections
    WHERE corrected > 0
    QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset ORDER BY corrected_at, price_text) = 1
), used AS (
    SELECT symbol, window_start, arrival, NOT coalesce(own.price > 0, false) AS is_redriven,
        if(is_redriven, corrected, own.price) AS price
    FROM parsed_ticks own LEFT JOIN chosen USING (partition_id, log_offset)
    WHERE symbol IS NOT NULL
)
SELECT symbol, window_start, $prices_by_arrival, count(*) AS tick_count, count(*) FILTER (is_redriven) AS redriven_count
FROM used
WHERE price IS NOT NULL
GROUP BY symbol, window_start

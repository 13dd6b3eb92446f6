WITH used AS (
    SELECT event_type, date_trunc('hour', ts) AS window_start, value AS price,
        row_number() OVER (ORDER BY event_id, ts, value) AS arrival
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND (value > 0 OR isnan(value))
), bars AS (
    SELECT event_type, window_start, $prices_by_arrival, count(*) AS event_count
    FROM (SELECT * FROM used QUALIFY window_start = max(window_start) OVER (PARTITION BY event_type ORDER BY arrival))
    GROUP BY event_type, window_start
)
SELECT event_type, window_start, open_price AS open_value, high_price AS high_value, low_price AS low_value,
    close_price AS close_value, event_count,
    window_start < max(window_start) OVER (PARTITION BY event_type) AS is_closed
FROM bars

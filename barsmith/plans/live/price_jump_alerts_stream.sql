WITH closes AS (
    SELECT symbol, window_start,
        lag(arg_max(price, arrival)) OVER (PARTITION BY symbol ORDER BY window_start) AS previous_close
    FROM finite_ticks
    WHERE NOT is_late
    GROUP BY symbol, window_start
)
SELECT partition_id, log_offset, symbol, event_time, price, previous_close,
    CASE WHEN price > 1.05::DOUBLE * previous_close THEN 'up' WHEN price < 0.95::DOUBLE * previous_close THEN 'down'
    END AS direction
FROM finite_ticks JOIN closes USING (symbol, window_start)
WHERE NOT is_late AND direction IS NOT NULL

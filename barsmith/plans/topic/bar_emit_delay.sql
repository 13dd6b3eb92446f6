SELECT symbol, window_start,
    lead(min(received_at)) OVER (PARTITION BY symbol ORDER BY window_start) AS released_at,
    floor((epoch_us(released_at) - epoch_us(window_start)) / 1000)::BIGINT - 60000 AS delay_ms
FROM valid_ticks
WHERE symbol IS NOT NULL AND NOT late_for_symbol
GROUP BY symbol, window_start

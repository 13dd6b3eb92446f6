SELECT symbol, window_start, received_at, $readable_prices AS prices
FROM state_changelog
QUALIFY row_number() OVER (
    PARTITION BY symbol, window_start ORDER BY received_at DESC, partition_id DESC, log_offset DESC
) = 1

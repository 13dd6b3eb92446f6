SELECT symbol, window_start, prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price,
    prices[4] AS close_price, received_at AS updated_at
FROM state_entries
WHERE prices IS NOT NULL AND window_start > (SELECT max(window_start) FROM state_changelog) - INTERVAL 24 HOURS

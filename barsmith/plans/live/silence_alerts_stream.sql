SELECT symbol, received_at AS last_seen_at, lead(received_at) OVER (PARTITION BY symbol ORDER BY arrival) AS resumed_at
FROM valid_ticks
WHERE symbol IS NOT NULL
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 5 MINUTES

SELECT *
FROM parsed_ticks
WHERE price IS NOT NULL
QUALIFY window_start = max(window_start) OVER (ORDER BY arrival)

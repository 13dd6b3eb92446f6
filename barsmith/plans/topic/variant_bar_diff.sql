WITH simple_run AS (
    SELECT window_start, $bar_text AS simple_text
    FROM (SELECT window_start, $prices_by_arrival FROM simple_ticks GROUP BY window_start)
), production_run AS (
    SELECT window_start, $bar_text AS production_text FROM production_bars WHERE is_closed
)
SELECT *
FROM simple_run FULL JOIN production_run USING (window_start)
WHERE simple_text IS DISTINCT FROM production_text

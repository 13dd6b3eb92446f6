WITH live AS (
    SELECT DISTINCT partition_id, window_start FROM valid_ticks WHERE window_start = date_trunc('minute', received_at)
), minutes AS (
    SELECT partition_id, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM live GROUP BY partition_id
), silent AS (
    SELECT *, if(window_start IN (SELECT window_start FROM live), 'stall', 'outage') AS kind
    FROM minutes ANTI JOIN live USING (partition_id, window_start)
), runs AS (
    SELECT *, epoch_us(window_start) // 60000000 - row_number() OVER (PARTITION BY partition_id, kind ORDER BY window_start) AS run
    FROM silent
), held AS (
    SELECT * FROM valid_ticks
    QUALIFY window_start = max(window_start) OVER (PARTITION BY partition_id ORDER BY arrival)
        AND date_trunc('minute', received_at) > window_start
)
SELECT partition_id, min(window_start) AS start_time, max(window_start) + INTERVAL 1 MINUTE AS end_time, kind,
    count(arrival) AS held_count, count(*) FILTER (late_for_feed) AS late_count
FROM runs LEFT JOIN held USING (partition_id, window_start)
GROUP BY partition_id, kind, run
HAVING kind = 'outage' OR held_count > 0

WITH scoped AS (
    SELECT 'all' AS scope, '' AS series, window_start, feed_time AS stream_time FROM valid_ticks
    UNION ALL
    SELECT 'symbol', symbol, window_start, symbol_time FROM valid_ticks WHERE symbol IS NOT NULL
), candidates AS (
    SELECT scope, unnest([0, 1, 5, 10, 30, 60, 300, 3600, 86400]) AS grace_seconds
    FROM (SELECT unnest(['all', 'symbol']) AS scope)
), judged AS (
    SELECT *, stream_time >= window_start + to_seconds(60 + grace_seconds) AS is_dropped
    FROM candidates LEFT JOIN scoped USING (scope)
)
SELECT scope, grace_seconds, count(window_start) AS tick_count, count(*) FILTER (is_dropped) AS dropped_count,
    count(DISTINCT (series, window_start)) FILTER (is_dropped) AS damaged_bars
FROM judged
GROUP BY scope, grace_seconds

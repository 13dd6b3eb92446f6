WITH keyed AS (
    SELECT *, max(window_start) OVER (PARTITION BY partition_id ORDER BY arrival) AS partition_minute,
        max(window_start) OVER (PARTITION BY partition_id, symbol ORDER BY arrival) AS symbol_minute
    FROM valid_ticks WHERE symbol IS NOT NULL
), eligible AS (
    SELECT 'symbol' AS clock, * FROM keyed WHERE window_start = symbol_minute
    UNION ALL SELECT 'partition', * FROM keyed WHERE window_start = partition_minute
), closers AS (
    SELECT DISTINCT clock, symbol, e.window_start, later.partition_id AS closer
    FROM eligible e JOIN (SELECT symbol, partition_id, max(window_start) AS reached FROM keyed GROUP BY ALL) later USING (symbol)
    WHERE clock = 'symbol' AND reached > e.window_start
), placed AS (
    SELECT *, arrival = min(arrival) OVER share AS is_first, arrival = max(arrival) OVER share AS is_last
    FROM eligible WINDOW share AS (PARTITION BY clock, symbol, window_start, partition_id)
)
SELECT clock, symbol, window_start, count(DISTINCT partition_id) AS partition_count,
    min(price) FILTER (is_first) AS least_open, max(price) FILTER (is_first) AS greatest_open,
    min(price) FILTER (is_last OR closer <> partition_id) AS least_close,
    max(price) FILTER (is_last OR closer <> partition_id) AS greatest_close,
    NOT list_has_all(list(partition_id), list(closer)) AS may_be_missing
FROM placed LEFT JOIN closers USING (clock, symbol, window_start)
GROUP BY clock, symbol, window_start
HAVING least_open < greatest_open OR least_close < greatest_close OR may_be_missing

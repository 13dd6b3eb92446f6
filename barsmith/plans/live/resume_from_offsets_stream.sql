WITH positions AS (
    SELECT partition_id, last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM offset_commits
    WHERE group_name = 'final-bars'
    GROUP BY partition_id
)
SELECT partition_id, log_offset, symbol, price_text, event_time, received_at
FROM ticks LEFT JOIN positions USING (partition_id)
WHERE next_offset IS NULL OR log_offset >= next_offset

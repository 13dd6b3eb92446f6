WITH saved AS (
    SELECT group_name, partition_id, committed_at, max(next_offset) AS next_offset FROM offset_commits GROUP BY ALL
), ends AS (
    SELECT partition_id, received_at,
        max(max(log_offset)) OVER (PARTITION BY partition_id ORDER BY received_at) + 1 AS end_offset
    FROM ticks
    GROUP BY partition_id, received_at
)
SELECT saved.*, end_offset, if(end_offset < next_offset, 0, end_offset - next_offset) AS lag_offsets
FROM saved ASOF LEFT JOIN ends ON saved.partition_id = ends.partition_id AND committed_at >= received_at

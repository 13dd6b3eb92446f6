WITH published AS (
    SELECT symbol, window_start, list_transform(prices, $six_decimals) AS on_topic
    FROM topic_versions
    WHERE prices IS NOT NULL
), kept AS (
    SELECT DISTINCT symbol, window_start,
        list_transform([open_price, high_price, low_price, close_price], $six_decimals) AS in_table
    FROM bar_history
)
SELECT symbol, window_start::DATE AS bar_date,
    count(*) FILTER (on_topic = in_table) AS equal_count, count(*) FILTER (on_topic <> in_table) AS different_count,
    count(*) FILTER (in_table IS NULL) AS topic_only_count, count(*) FILTER (on_topic IS NULL) AS table_only_count
FROM published FULL JOIN kept USING (symbol, window_start)
GROUP BY ALL

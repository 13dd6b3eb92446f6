SELECT partition_id, log_offset, window_start,
    first(price) OVER bar AS open_price,
    if(isnan(open_price), open_price, max(price) FILTER (NOT isnan(price)) OVER bar) AS high_price,
    if(isnan(open_price), open_price, min(price) OVER bar) AS low_price,
    price AS close_price,
    count(*) OVER bar AS tick_count
FROM simple_ticks
WINDOW bar AS (PARTITION BY window_start ORDER BY arrival)

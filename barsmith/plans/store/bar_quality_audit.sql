WITH bars AS (
    SELECT *, [open_price, high_price, low_price, close_price] AS prices
    FROM (SELECT *, count(*) AS copies FROM bar_history GROUP BY ALL)
), checked AS (
    SELECT symbol, window_start, unnest([
        if(copies > 1, 'repeated', NULL),
        if(window_start <> date_trunc('minute', window_start) OR window_end <> window_start + INTERVAL 1 MINUTE,
            'bad_window', NULL),
        if(list_count(prices) < 4, 'missing_price', NULL),
        if(len(list_filter(prices, lambda price: NOT isfinite(price))) > 0, 'not_finite', NULL),
        if(list_min(prices) <= 0, 'not_positive', NULL),
        if(len(list_filter(prices, lambda price: isfinite(price))) = 4
            AND (least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price),
            'bad_order', NULL)
    ]) AS violation, copies
    FROM bars
)
SELECT * FROM checked WHERE violation IS NOT NULL

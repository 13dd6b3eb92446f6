WITH screened AS (
    SELECT symbol, window_start, event_no, price AS raw_price,
        quantile_disc(price, 0.5) OVER (
            PARTITION BY symbol ORDER BY event_no ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
        ) AS middle
    FROM finite_ticks
), cleared AS (
    SELECT *, if(raw_price BETWEEN 0.98::DOUBLE * middle AND 1.02::DOUBLE * middle, raw_price, NULL) AS price
    FROM screened
)
SELECT symbol, window_start, $prices_by_event_time, count(price) AS tick_count, count(*) - count(price) AS spike_count
FROM cleared
GROUP BY symbol, window_start

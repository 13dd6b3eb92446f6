WITH ratios AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY window_start) AS peak, close_price / peak AS ratio
    FROM sound_bars
), troughs AS (
    SELECT symbol, peak, ratio, if(ratio < 1, window_start, NULL) AS trough_time
    FROM ratios
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ratio, window_start) = 1
)
SELECT symbol, 1 - ratio AS drawdown, min(window_start) FILTER (close_price = peak AND ratio < 1) AS peak_time,
    trough_time, min(window_start) FILTER (close_price >= peak AND window_start > trough_time) AS recovery_time
FROM troughs JOIN sound_bars USING (symbol)
GROUP BY symbol, ratio, trough_time

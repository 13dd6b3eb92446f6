WITH shapes AS (
    SELECT *, greatest(open_price, close_price) AS top, least(open_price, close_price) AS bottom, top - bottom AS body,
        high_price - top AS upper_wick, bottom - low_price AS lower_wick, sign(close_price - open_price) AS trend
    FROM sound_bars
), checked AS (
    SELECT bar.symbol, bar.window_start, unnest([
        if(bar.high_price > bar.low_price AND 10 * bar.body <= bar.high_price - bar.low_price, 'doji', NULL),
        if(bar.body > 0 AND bar.lower_wick >= 2 * bar.body AND bar.upper_wick <= bar.body, 'hammer', NULL),
        if(bar.body > 0 AND bar.upper_wick >= 2 * bar.body AND bar.lower_wick <= bar.body, 'shooting_star', NULL),
        if(bar.trend * earlier.trend = -1 AND bar.top > earlier.top AND bar.bottom < earlier.bottom,
            if(bar.trend = 1, 'bullish_engulfing', 'bearish_engulfing'), NULL)
    ]) AS pattern_name
    FROM shapes bar LEFT JOIN shapes earlier ON bar.symbol = earlier.symbol AND bar.window_start = earlier.window_end
)
SELECT * FROM checked WHERE pattern_name IS NOT NULL

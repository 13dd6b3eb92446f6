WITH stripped AS (
    SELECT * EXCLUDE (price), regexp_replace(regexp_replace(
        regexp_replace(price_text, '\A[\p{Sc}\p{Z}\x00-\x20]+|[\p{Sc}\p{Z}\x00-\x20]+\z', '', 'g'),
        '(\d)_(\d)', '\1\2', 'g'), '(\d)_(\d)', '\1\2', 'g') AS bare,
        regexp_extract(bare, '\A\d+([,.''’\p{Z}])', 1) AS mark
    FROM parsed_ticks
    WHERE price IS NULL
), readings AS (
    SELECT *,
        CASE WHEN mark <> '' AND '#' NOT IN bare
            AND regexp_full_match(replace(bare, mark, '#'), '[1-9]\d{0,2}(#\d{3}){1,9}([.,]\d+)?')
        THEN replace(replace(bare, mark, ''), ',', '.')::DOUBLE END AS grouped,
        coalesce(list_transform([replace(bare, ',', '.')], $number)[1], grouped) AS found
    FROM stripped
), ranges AS (
    SELECT symbol, window_start, min(price) * 0.98::DOUBLE AS low, max(price) * 1.02::DOUBLE AS high
    FROM finite_ticks GROUP BY ALL
)
SELECT partition_id, log_offset, symbol, event_time, price_text,
    if(grouped BETWEEN low AND high, grouped, found) AS price, price BETWEEN low AND high AS is_plausible
FROM readings LEFT JOIN ranges USING (symbol, window_start)
WHERE isfinite(found) AND found > 0

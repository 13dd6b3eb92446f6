lambda raw: list_transform([regexp_replace(raw, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')], lambda t: CASE
    WHEN regexp_full_match(t, '[+-]?NaN') THEN 'NaN'::DOUBLE
    WHEN regexp_full_match(t, '[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
        THEN if(t[1] = '-', -1.0::DOUBLE, 1.0::DOUBLE)
            * coalesce(try_cast(rtrim(ltrim(t, '+-'), 'dDfF') AS DOUBLE), 'Infinity'::DOUBLE)
    WHEN regexp_full_match(t, '(?i)[+-]?0x([0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)p[+-]?[0-9]+[df]?')
        THEN if(t[1] = '-', -1.0::DOUBLE, 1.0::DOUBLE)
            * ('0x' || replace(regexp_extract(t, '(?i)x([0-9a-f.]+)p', 1), '.', ''))::UBIGINT::DOUBLE
            * pow(2, regexp_extract(t, '(?i)p([+-]?[0-9]+)', 1)::INT
                - 4 * length(regexp_extract(t, '(?i)\.([0-9a-f]*)p', 1)))
END)[1]

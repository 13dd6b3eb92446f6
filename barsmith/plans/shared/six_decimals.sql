lambda p: CASE
    WHEN p IS NULL THEN 'null'
    WHEN isnan(p) THEN 'NaN'
    ELSE if(signbit(p), '-', '') || CASE
        WHEN isinf(p) THEN 'Infinity'
        WHEN abs(p) < 1e-7 THEN '0.000000'
        ELSE abs(p)::VARCHAR::DECIMAL(38, 6)::VARCHAR
    END
END

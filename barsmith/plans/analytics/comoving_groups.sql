WITH RECURSIVE links AS (
    SELECT symbol_a AS one, symbol_b AS other FROM linked_pairs UNION ALL SELECT symbol_b, symbol_a FROM linked_pairs
), reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM sound_bars
    UNION
    SELECT symbol, other FROM reach JOIN links ON reached = one
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol

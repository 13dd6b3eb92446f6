WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
                                  FOR i IN generate_series(1, greatest(1, len(words) - 3))]) AS shingle
  FROM worded WHERE len(words) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT one, other
  FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) WHERE one <> other GROUP BY ALL)
  JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached(doc_id, node) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, size AS n_shingles, (SELECT min(node) FROM reached r WHERE r.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes

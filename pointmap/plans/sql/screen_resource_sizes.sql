-- Real or declared size of every resource, its display text and the 50 MiB screen.
WITH lines AS (
  SELECT resource_id, sum(octet_length(encode(line)) + 1) AS b FROM file_lines GROUP BY resource_id
), books AS (
  SELECT resource_id, sum(octet_length(content)) AS b
  FROM (SELECT DISTINCT ON (resource_id, file_name) * FROM workbook_files) GROUP BY resource_id
), sized AS (
  SELECT p.resource_id, CAST(coalesce(l.b, w.b, p.size) AS BIGINT) AS bytes, coalesce(l.b, w.b) IS NOT NULL AS real_known
  FROM portal_resources p LEFT JOIN lines l USING (resource_id) LEFT JOIN books w USING (resource_id)
), unit AS (
  SELECT *, CASE WHEN bytes > 0 THEN least(floor(ln(bytes) / ln(1024)), 4) END AS i FROM sized
)
SELECT resource_id, bytes, real_known,
       CASE WHEN bytes IS NULL THEN NULL WHEN bytes = 0 THEN '0 B'
            ELSE printf('%.1f', round_even(bytes / pow(1024, i) * 10, 0) / 10) || ' ' || ['B', 'KB', 'MB', 'GB', 'TB'][CAST(i AS INTEGER) + 1]
       END AS size_text,
       bytes IS NULL OR bytes <= 50 * 1024 * 1024 AS accepted
FROM unit

-- Warehouse names that differ only by surrounding whitespace or case.
WITH n AS (SELECT warehouse_name, lower(regexp_replace(warehouse_name, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS norm FROM
  (SELECT warehouse_name FROM tag_log UNION ALL SELECT warehouse_name FROM handheld_submissions))
SELECT norm, count(DISTINCT warehouse_name) AS variants, count(*) AS rows FROM n
WHERE norm IS NOT NULL AND norm <> '' GROUP BY norm HAVING count(DISTINCT warehouse_name) > 1

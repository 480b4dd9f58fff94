-- Tags in stock per warehouse id and SKU id beside the book quantity of the first balance row.
WITH map(name, id) AS (VALUES ('BathMat', '402117'), ('BathTowel', '402118'), ('HandTowel', '402119'),
  ('DoubleDuvetCover', '402131'), ('DoubleSheets', '402132'), ('SingleDuvetCover', '402141'),
  ('singleSheets', '402142'), ('pillowcase', '402150')
), listed AS (
  SELECT p.seq, m.id, regexp_replace(unnest(string_split(p.scanned_rfid_list_str, ',')), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tag
  FROM picking_details p JOIN map m ON p.selected_sku = m.name
), skus AS (
  SELECT tag, id FROM listed QUALIFY row_number() OVER (PARTITION BY tag ORDER BY seq DESC) = 1
), named AS (
  SELECT warehouse_name, regexp_replace(warehouse_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS id FROM stock_entries
), places AS (
  SELECT warehouse_name, min(id) AS id FROM named WHERE id <> '' GROUP BY ALL
), counted AS (
  SELECT w.id AS wh, s.id AS sku, count(DISTINCT i.rfid_id) AS n
  FROM tag_inventory i JOIN skus s ON i.rfid_id = s.tag JOIN places w ON i.wh_name = w.warehouse_name
  WHERE i.status = 'receiving' GROUP BY ALL
), book AS (
  SELECT listing_id AS wh, SKU AS sku, current_quantity AS n FROM stock_balances
  QUALIFY row_number() OVER (PARTITION BY listing_id, SKU ORDER BY seq) = 1
)
SELECT wh AS warehouse_id, sku AS SKU, coalesce(c.n, 0) AS counted, coalesce(b.n, 0) AS book,
       coalesce(c.n, 0) - coalesce(b.n, 0) AS variance
FROM counted c FULL JOIN book b USING (wh, sku)

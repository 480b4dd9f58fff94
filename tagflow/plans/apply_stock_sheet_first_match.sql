-- Balances where only the lowest-seq row of each key receives the delta.
WITH b AS (SELECT *, row_number() OVER (PARTITION BY listing_id, SKU ORDER BY seq) AS rn FROM stock_balances)
SELECT b.seq, b.listing_id, b.SKU,
  CASE WHEN d.SKU IS NULL OR b.rn <> 1 THEN b.current_quantity ELSE coalesce(b.current_quantity, 0) + d.delta END AS current_quantity,
  CASE WHEN d.SKU IS NULL OR b.rn <> 1 THEN b.recorded_at ELSE DATE '2026-07-05' END AS recorded_at
FROM b LEFT JOIN (SELECT warehouse_id, SKU, CAST(sum(sign * q) AS BIGINT) AS delta, count(*) AS cells
   FROM (SELECT *, (CASE WHEN regexp_full_match(translate(regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS BIGINT) END) AS q, (CASE WHEN category IN ('1_通常入庫', '2_追加発注入庫') THEN 1 WHEN category IN ('3_通常出庫', '4_横持ち出庫', '5_不具合品') THEN -1 END) AS sign, (CASE sku_name WHEN 'BathMat' THEN '402117' WHEN 'BathTowel' THEN '402118' WHEN 'HandTowel' THEN '402119' WHEN 'DoubleDuvetCover' THEN '402131' WHEN 'DoubleSheets' THEN '402132' WHEN 'SingleDuvetCover' THEN '402141' WHEN 'singleSheets' THEN '402142' WHEN 'pillowcase' THEN '402150' END) AS SKU
   FROM (UNPIVOT (SELECT transaction_id, entry_date, user_name, warehouse_id, warehouse_name, category, BathMat, BathTowel, DoubleDuvetCover, DoubleSheets, HandTowel, SingleDuvetCover, pillowcase, singleSheets, FaceTowel, tick FROM (SELECT * FROM stock_entries WHERE NOT (regexp_replace(tick, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NOT DISTINCT FROM '✔️'))) ON BathMat, BathTowel, DoubleDuvetCover, DoubleSheets, HandTowel, SingleDuvetCover, pillowcase, singleSheets, FaceTowel INTO NAME sku_name VALUE cell)) WHERE sign IS NOT NULL AND SKU IS NOT NULL AND coalesce(q, 0) <> 0
   GROUP BY warehouse_id, SKU) d ON b.listing_id = d.warehouse_id AND b.SKU = d.SKU

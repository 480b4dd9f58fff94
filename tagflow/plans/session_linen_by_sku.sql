-- Linen per picking session and SKU, with the tags missing from the session's closing list.
WITH p AS (SELECT cleaning_id, CASE WHEN selected_sku <> 'END' THEN selected_sku END AS sku_name,
    unnest(list_filter(list_transform(string_split(scanned_rfid_list_str, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '')) AS rfid_id
  FROM picking_details WHERE cleaning_id IS NOT NULL
    AND (selected_sku = 'END' OR upper(regexp_replace(selected_sku, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) NOT IN ('', 'END'))),
d AS (SELECT DISTINCT * FROM p),
e AS (SELECT cleaning_id, sku_name, bool_or(sku_name IS NULL) OVER (PARTITION BY cleaning_id, rfid_id) AS closed,
    count(sku_name) OVER (PARTITION BY cleaning_id, rfid_id) AS skus FROM d),
g AS (SELECT cleaning_id, sku_name, count(*) AS tags, count(*) FILTER (closed) AS closed
  FROM e WHERE sku_name IS NOT NULL OR skus = 0 GROUP BY ALL)
SELECT g.cleaning_id, sku_name, t.listing_id, t.room_name_common_area_name AS warehouse_name, tags, closed, tags - closed AS missing
FROM g LEFT JOIN (SELECT * FROM cleaning_tours WHERE cleaning_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cleaning_id ORDER BY seq) = 1) t ON t.cleaning_id = g.cleaning_id

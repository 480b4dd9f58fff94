-- Tag inventory after the five refresh stages in order, with run_ts 2026-07-05 00:00:00 UTC.
WITH
hs AS (SELECT *, list_filter(list_transform(string_split(rfid_list, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS toks FROM handheld_submissions WHERE processed = false),
hx AS (SELECT seq AS sub_seq, CASE WHEN log_id IS NULL OR log_id = '' THEN 'log_hs' || CAST(seq AS VARCHAR) ELSE log_id END AS log_id,
         warehouse_name, listing_id, unnest(toks) AS rfid_id, generate_subscripts(toks, 1) - 1 AS pos FROM hs),
lay1 AS (SELECT coalesce((SELECT max(seq) FROM tag_log), -1) AS b, coalesce((SELECT max(pos) FROM hx), 0) + 1 AS w),
log1 AS (SELECT seq, pos, log_kind, log_id, rfid_id, warehouse_name, listing_id, source, hardwareKey, received_at, processed FROM tag_log UNION ALL
  SELECT lay1.b + 1 + sub_seq * lay1.w + pos, CAST(pos AS INTEGER), 'small', log_id, rfid_id, warehouse_name, listing_id,
         'AppSheet', CAST(NULL AS VARCHAR), TIMESTAMP '2026-07-05 09:00:00', false FROM hx, lay1),
p_s2 AS (SELECT l.* FROM log1 l WHERE l.log_kind = 'small' AND l.processed = false
  AND NOT EXISTS (SELECT 1 FROM processed_ledger x WHERE x.log_id = l.log_id AND x.log_type = 'receiving')),
v_s2 AS (SELECT * FROM p_s2 WHERE ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> ''))),
w_s2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rfid_id
   ORDER BY received_at DESC NULLS LAST, seq DESC, pos DESC) AS rn FROM v_s2) WHERE rn = 1),
inv_s2 AS (SELECT i.rfid_id,
  CASE WHEN w.rfid_id IS NULL THEN i.status ELSE 'receiving' END AS status,
  CASE WHEN w.rfid_id IS NULL THEN i.epc ELSE w.rfid_id END AS epc,
  CASE WHEN w.rfid_id IS NULL THEN i.hardwareKey ELSE 'AppSheet' END AS hardwareKey,
  CASE WHEN w.rfid_id IS NULL THEN i.read_timestamp ELSE strftime(w.received_at, '%Y-%m-%d %H:%M:%S.%f') END AS read_timestamp,
  CASE WHEN w.rfid_id IS NULL THEN i.listing_id ELSE w.listing_id END AS listing_id,
  CASE WHEN w.rfid_id IS NULL THEN i.wh_name ELSE w.warehouse_name END AS wh_name
  FROM tag_inventory i LEFT JOIN w_s2 w ON i.rfid_id = w.rfid_id),
led_s2 AS (SELECT log_id, rfid_id, log_type, processed_at FROM processed_ledger
  UNION ALL SELECT log_id, rfid_id, 'receiving', CAST(NULL AS TIMESTAMPTZ) FROM v_s2 v
  WHERE NOT EXISTS (SELECT 1 FROM processed_ledger y WHERE y.log_id IS NOT DISTINCT FROM v.log_id
    AND y.rfid_id IS NOT DISTINCT FROM v.rfid_id AND y.log_type = 'receiving')),
p_s3 AS (SELECT l.* FROM log1 l WHERE l.log_kind = 'large' AND l.processed = false
  AND NOT EXISTS (SELECT 1 FROM led_s2 x WHERE x.log_id = l.log_id AND x.log_type = 'receiving')),
v_s3 AS (SELECT * FROM p_s3 WHERE ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> ''))),
w_s3 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rfid_id
   ORDER BY received_at DESC NULLS LAST, seq DESC, pos DESC) AS rn FROM v_s3) WHERE rn = 1),
inv_s3 AS (SELECT i.rfid_id,
  CASE WHEN w.rfid_id IS NULL THEN i.status ELSE 'receiving' END AS status,
  CASE WHEN w.rfid_id IS NULL THEN i.epc ELSE w.rfid_id END AS epc,
  CASE WHEN w.rfid_id IS NULL THEN i.hardwareKey ELSE w.hardwareKey END AS hardwareKey,
  CASE WHEN w.rfid_id IS NULL THEN i.read_timestamp ELSE strftime(w.received_at, '%Y-%m-%d %H:%M:%S.%f') END AS read_timestamp,
  CASE WHEN w.rfid_id IS NULL THEN i.listing_id ELSE w.listing_id END AS listing_id,
  CASE WHEN w.rfid_id IS NULL THEN i.wh_name ELSE w.warehouse_name END AS wh_name
  FROM inv_s2 i LEFT JOIN w_s3 w ON i.rfid_id = w.rfid_id),
led_s3 AS (SELECT log_id, rfid_id, log_type, processed_at FROM led_s2
  UNION ALL SELECT log_id, rfid_id, 'receiving', CAST(NULL AS TIMESTAMPTZ) FROM v_s3 v
  WHERE NOT EXISTS (SELECT 1 FROM led_s2 y WHERE y.log_id IS NOT DISTINCT FROM v.log_id
    AND y.rfid_id IS NOT DISTINCT FROM v.rfid_id AND y.log_type = 'receiving')),
pc AS (SELECT *, list_filter(list_transform(string_split(scanned_rfid_list_str, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS toks FROM picking_details
       WHERE selected_sku = 'END' AND is_formatted = false AND is_processing = false),
ph AS (SELECT pc.seq, pc.log_id, pc.toks, t.listing_id AS t_listing, t.room_name_common_area_name AS t_room
       FROM pc JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cleaning_id ORDER BY seq) AS rn
   FROM cleaning_tours WHERE cleaning_id IS NOT NULL) WHERE rn = 1) t ON pc.cleaning_id = t.cleaning_id WHERE len(pc.toks) > 0),
px AS (SELECT seq AS sub_seq, CASE WHEN log_id IS NULL OR log_id = '' THEN 'log_pd' || CAST(seq AS VARCHAR) ELSE log_id END AS log_id,
         t_listing, t_room, unnest(toks) AS rfid_id, generate_subscripts(toks, 1) - 1 AS pos FROM ph),
lay2 AS (SELECT coalesce((SELECT max(seq) FROM log1), -1) AS b, coalesce((SELECT max(pos) FROM px), 0) + 1 AS w),
log2 AS (SELECT seq, pos, log_kind, log_id, rfid_id, warehouse_name, listing_id, source, hardwareKey, received_at, processed FROM log1 UNION ALL
  SELECT lay2.b + 1 + sub_seq * lay2.w + pos, CAST(pos AS INTEGER), 'picking', log_id, rfid_id, t_room, t_listing,
         'AppSheet', CAST(NULL AS VARCHAR), TIMESTAMP '2026-07-05 09:00:00', false FROM px, lay2),
p_s5 AS (SELECT l.* FROM log2 l WHERE l.log_kind = 'picking' AND l.processed = false
  AND NOT EXISTS (SELECT 1 FROM led_s3 x WHERE x.log_id = l.log_id AND x.log_type = 'picking')),
v_s5 AS (SELECT * FROM p_s5 WHERE ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> ''))),
w_s5 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rfid_id
   ORDER BY received_at DESC NULLS LAST, seq DESC, pos DESC) AS rn FROM v_s5) WHERE rn = 1),
inv_s5 AS (SELECT i.rfid_id,
  CASE WHEN w.rfid_id IS NULL THEN i.status ELSE 'Picking' END AS status,
  CASE WHEN w.rfid_id IS NULL THEN i.epc ELSE coalesce(i.epc, w.rfid_id) END AS epc,
  CASE WHEN w.rfid_id IS NULL THEN i.hardwareKey ELSE w.source END AS hardwareKey,
  CASE WHEN w.rfid_id IS NULL THEN i.read_timestamp ELSE strftime(w.received_at, '%Y-%m-%d %H:%M:%S.%f') END AS read_timestamp,
  CASE WHEN w.rfid_id IS NULL THEN i.listing_id ELSE w.listing_id END AS listing_id,
  CASE WHEN w.rfid_id IS NULL THEN i.wh_name ELSE w.warehouse_name END AS wh_name
  FROM inv_s3 i LEFT JOIN w_s5 w ON i.rfid_id = w.rfid_id),
led_s5 AS (SELECT log_id, rfid_id, log_type, processed_at FROM led_s3
  UNION ALL SELECT log_id, rfid_id, 'picking', CAST(NULL AS TIMESTAMPTZ) FROM v_s5 v
  WHERE NOT EXISTS (SELECT 1 FROM led_s3 y WHERE y.log_id IS NOT DISTINCT FROM v.log_id
    AND y.rfid_id IS NOT DISTINCT FROM v.rfid_id AND y.log_type = 'picking'))
SELECT * FROM inv_s5

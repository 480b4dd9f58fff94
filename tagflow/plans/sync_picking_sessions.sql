-- Picking log rows of a picking sync: closed sessions with a tour and a non-empty list.
WITH c AS (SELECT *, list_filter(list_transform(string_split(scanned_rfid_list_str, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS toks FROM picking_details
           WHERE selected_sku = 'END' AND is_formatted = false AND is_processing = false),
h AS (SELECT c.seq, c.log_id, c.toks, t.listing_id AS t_listing, t.room_name_common_area_name AS t_room
      FROM c JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cleaning_id ORDER BY seq) AS rn
   FROM cleaning_tours WHERE cleaning_id IS NOT NULL) WHERE rn = 1) t ON c.cleaning_id = t.cleaning_id WHERE len(c.toks) > 0),
x AS (SELECT seq, log_id, t_listing, t_room, unnest(toks) AS rfid_id, generate_subscripts(toks, 1) - 1 AS pos FROM h)
SELECT seq, CAST(pos AS INTEGER) AS pos,
  CASE WHEN log_id IS NULL OR log_id = '' THEN 'log_pd' || CAST(seq AS VARCHAR) ELSE log_id END AS log_id,
  rfid_id, t_room AS warehouse_name, t_listing AS listing_id, 'AppSheet' AS source, TIMESTAMP '2026-07-05 09:00:00' AS received_at,
  false AS processed
FROM x

-- Tag-log rows of a handheld sync: one per kept token of each pending submission.
WITH p AS (SELECT *, list_filter(list_transform(string_split(rfid_list, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS toks FROM handheld_submissions WHERE processed = false),
x AS (SELECT seq, log_id, warehouse_name, listing_id, unnest(toks) AS rfid_id,
             generate_subscripts(toks, 1) - 1 AS pos FROM p)
SELECT seq, CAST(pos AS INTEGER) AS pos,
  CASE WHEN log_id IS NULL OR log_id = '' THEN 'log_hs' || CAST(seq AS VARCHAR) ELSE log_id END AS log_id,
  rfid_id, warehouse_name, listing_id, 'AppSheet' AS source, TIMESTAMP '2026-07-05 09:00:00' AS received_at, false AS processed
FROM x

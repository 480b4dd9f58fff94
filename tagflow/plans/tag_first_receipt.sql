-- First valid receipt of each tag and the number of receipts.
SELECT rfid_id, arg_min_null(seq, (received_at, seq, pos)) AS seq, arg_min_null(log_kind, (received_at, seq, pos)) AS log_kind,
  arg_min_null(log_id, (received_at, seq, pos)) AS log_id, arg_min_null(warehouse_name, (received_at, seq, pos)) AS warehouse_name,
  arg_min_null(listing_id, (received_at, seq, pos)) AS listing_id, min(received_at) AS received_at, count(*) AS receipts
FROM tag_log WHERE ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> '')) AND log_kind IN ('small', 'large') GROUP BY rfid_id

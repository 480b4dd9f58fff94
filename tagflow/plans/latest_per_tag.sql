-- Newest valid tag-log row per tag.
SELECT rfid_id, seq, pos, log_kind, log_id, warehouse_name, listing_id, received_at FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rfid_id
   ORDER BY received_at DESC NULLS LAST, seq DESC, pos DESC) AS rn FROM tag_log WHERE ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> ''))) WHERE rn = 1)

-- Every tag-log row with its validity and missing fields.
SELECT seq, ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> '')) AS valid, CASE WHEN NOT ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> '')) THEN 'missing field(s)' END AS reason,
  nullif(concat_ws(',', CASE WHEN NOT (rfid_id IS NOT NULL AND rfid_id <> '') THEN 'rfid_id' END,
                        CASE WHEN NOT (listing_id IS NOT NULL AND listing_id <> '') THEN 'listing_id' END,
                        CASE WHEN NOT (warehouse_name IS NOT NULL AND warehouse_name <> '') THEN 'warehouse_name' END), '') AS missing
FROM tag_log

-- Inventory rows whose location differs from the newest valid log row.
SELECT i.rfid_id, i.status, i.listing_id, i.wh_name, w.log_kind, w.listing_id AS log_listing_id,
  w.warehouse_name AS log_warehouse, w.received_at
FROM tag_inventory i JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rfid_id
   ORDER BY received_at DESC NULLS LAST, seq DESC, pos DESC) AS rn FROM tag_log WHERE ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> ''))) WHERE rn = 1) w ON i.rfid_id = w.rfid_id
WHERE i.listing_id IS DISTINCT FROM w.listing_id OR i.wh_name IS DISTINCT FROM w.warehouse_name

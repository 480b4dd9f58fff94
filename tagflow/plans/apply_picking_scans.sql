-- Inventory after applying pending valid picking log rows; an existing epc is kept.
WITH pending AS (
  SELECT l.* FROM tag_log l
  WHERE l.log_kind = 'picking' AND l.processed = false
    AND NOT EXISTS (SELECT 1 FROM processed_ledger p WHERE p.log_id = l.log_id AND p.log_type = 'picking')
), win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rfid_id
                 ORDER BY received_at DESC NULLS LAST, seq DESC, pos DESC) AS rn
                 FROM pending WHERE ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> ''))) WHERE rn = 1
)
SELECT i.rfid_id,
  CASE WHEN w.rfid_id IS NULL THEN i.status ELSE 'Picking' END AS status,
  CASE WHEN w.rfid_id IS NULL THEN i.epc ELSE coalesce(i.epc, w.rfid_id) END AS epc,
  CASE WHEN w.rfid_id IS NULL THEN i.hardwareKey ELSE w.source END AS hardwareKey,
  CASE WHEN w.rfid_id IS NULL THEN i.read_timestamp ELSE strftime(w.received_at, '%Y-%m-%d %H:%M:%S.%f') END AS read_timestamp,
  CASE WHEN w.rfid_id IS NULL THEN i.listing_id ELSE w.listing_id END AS listing_id,
  CASE WHEN w.rfid_id IS NULL THEN i.wh_name ELSE w.warehouse_name END AS wh_name
FROM tag_inventory i LEFT JOIN win w ON i.rfid_id = w.rfid_id

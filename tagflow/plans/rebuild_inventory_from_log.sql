-- Inventory as the newest valid log row of each tag tells it.
WITH v AS (SELECT *, bool_or(log_kind <> 'picking') OVER (PARTITION BY rfid_id) AS received
  FROM tag_log WHERE rfid_id <> '' AND listing_id <> '' AND warehouse_name <> ''),
w AS (SELECT * FROM v QUALIFY row_number() OVER (
  PARTITION BY rfid_id ORDER BY received_at DESC NULLS LAST, seq DESC, pos DESC) = 1)
SELECT i.rfid_id,
  CASE WHEN w.rfid_id IS NULL THEN i.status WHEN log_kind = 'picking' THEN 'Picking' ELSE 'receiving' END AS status,
  CASE WHEN w.rfid_id IS NULL THEN i.epc WHEN received THEN w.rfid_id ELSE coalesce(i.epc, w.rfid_id) END AS epc,
  CASE WHEN w.rfid_id IS NULL THEN i.hardwareKey WHEN log_kind = 'small' THEN 'AppSheet'
       WHEN log_kind = 'large' THEN w.hardwareKey ELSE w.source END AS hardwareKey,
  CASE WHEN w.rfid_id IS NULL THEN i.read_timestamp ELSE strftime(w.received_at, '%Y-%m-%d %H:%M:%S.%f') END AS read_timestamp,
  CASE WHEN w.rfid_id IS NULL THEN i.listing_id ELSE w.listing_id END AS listing_id,
  CASE WHEN w.rfid_id IS NULL THEN i.wh_name ELSE w.warehouse_name END AS wh_name
FROM tag_inventory i LEFT JOIN w ON i.rfid_id = w.rfid_id

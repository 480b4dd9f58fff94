-- Skip rows a run must append for invalid pending rows, without repeats.
WITH c AS (SELECT log_id, rfid_id, (CASE WHEN log_kind = 'picking' THEN 'picking' ELSE 'receiving' END) AS log_type, 'missing field(s)' AS reason, received_at
           FROM (SELECT l.* FROM tag_log l WHERE l.processed = false AND NOT EXISTS (
  SELECT 1 FROM processed_ledger p WHERE p.log_id = l.log_id
    AND p.log_type = CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END)) WHERE NOT ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> '')))
SELECT log_id, rfid_id, log_type, reason, max(received_at) AS received_at, TIMESTAMPTZ '2026-07-05 00:00:00+00' AS logged_at
FROM c WHERE NOT EXISTS (SELECT 1 FROM skipped_tags s WHERE s.log_type IS NOT DISTINCT FROM c.log_type
   AND s.log_id IS NOT DISTINCT FROM c.log_id AND s.rfid_id IS NOT DISTINCT FROM c.rfid_id
   AND s.reason IS NOT DISTINCT FROM c.reason)
GROUP BY log_id, rfid_id, log_type, reason

-- Known tags that several valid pending rows of one stage would update.
SELECT log_kind, rfid_id, count(*) AS source_rows, count(DISTINCT log_id) AS log_ids,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT l.* FROM tag_log l WHERE l.processed = false AND NOT EXISTS (
  SELECT 1 FROM processed_ledger p WHERE p.log_id = l.log_id
    AND p.log_type = CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END)) p WHERE ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> '')) AND rfid_id IN (SELECT rfid_id FROM tag_inventory)
GROUP BY log_kind, rfid_id HAVING count(*) > 1

-- Inventory after all staged reads went through the read log and the fixed-reader tag log.
WITH logged AS (
  SELECT id, read_timestamp, hardwareKey, epc FROM read_log WHERE id <> ''
  UNION ALL
  SELECT id, read_timestamp, hardwareKey, epc FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM tag_reads
    WHERE processed = false AND id <> '' AND id NOT IN (SELECT id FROM read_log WHERE id IS NOT NULL))
  WHERE rn = 1
), one AS (
  SELECT * FROM logged l
  WHERE NOT EXISTS (SELECT 1 FROM tag_log t WHERE t.log_kind = 'large' AND t.log_id = l.id)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY read_timestamp NULLS FIRST, hardwareKey NULLS FIRST, epc NULLS FIRST) = 1
), gate_log AS (
  SELECT seq, log_id, rfid_id, warehouse_name, listing_id, hardwareKey, received_at FROM tag_log l
  WHERE log_kind = 'large' AND processed = false
    AND NOT EXISTS (SELECT 1 FROM processed_ledger p WHERE p.log_id = l.log_id AND p.log_type = 'receiving')
  UNION ALL
  SELECT (SELECT max(seq) FROM tag_log) + row_number() OVER (ORDER BY r.id), r.id, r.epc, s.warehouse_name, s.listing_id, r.hardwareKey,
    CASE WHEN regexp_full_match(r.read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN coalesce(try_strptime(r.read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(r.read_timestamp, '%Y-%m-%dT%H:%M:%S'))
         WHEN regexp_full_match(r.read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(r.read_timestamp, '%Y/%m/%d %H:%M:%S') END
  FROM one r LEFT JOIN reader_sites s ON r.hardwareKey = s.hardwareKey
  WHERE NOT EXISTS (SELECT 1 FROM processed_ledger p WHERE p.log_id = r.id AND p.log_type = 'receiving')
), w AS (
  SELECT * FROM gate_log WHERE rfid_id <> '' AND listing_id <> '' AND warehouse_name <> ''
  QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY received_at DESC NULLS LAST, seq DESC) = 1
)
SELECT i.rfid_id,
  CASE WHEN w.rfid_id IS NULL THEN i.status ELSE 'receiving' END AS status,
  CASE WHEN w.rfid_id IS NULL THEN i.epc ELSE w.rfid_id END AS epc,
  CASE WHEN w.rfid_id IS NULL THEN i.hardwareKey ELSE w.hardwareKey END AS hardwareKey,
  CASE WHEN w.rfid_id IS NULL THEN i.read_timestamp ELSE strftime(w.received_at, '%Y-%m-%d %H:%M:%S.%f') END AS read_timestamp,
  CASE WHEN w.rfid_id IS NULL THEN i.listing_id ELSE w.listing_id END AS listing_id,
  CASE WHEN w.rfid_id IS NULL THEN i.wh_name ELSE w.warehouse_name END AS wh_name
FROM tag_inventory i LEFT JOIN w ON i.rfid_id = w.rfid_id

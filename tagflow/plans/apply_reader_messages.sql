-- Inventory after applying the located reads of all messages with the pending fixed-reader rows.
WITH e AS (SELECT * FROM (SELECT seq, arrived_at, body, is_object,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.commandCode') END AS commandCode,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.hardwareKey') END AS hardwareKey,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.tagRecNums') END AS tagRecNums,
   CASE WHEN is_object AND json_type(jbody, '$.tagRecords') = 'ARRAY' THEN json_array_length(jbody, '$.tagRecords') END AS n_rec,
   CASE WHEN is_object AND json_type(jbody, '$.tagRecords') = 'ARRAY' THEN json_extract(jbody, '$.tagRecords[*]') END AS recs
   FROM (SELECT seq, arrived_at, body, jbody, coalesce(json_type(jbody) = 'OBJECT', false) AS is_object
   FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM reader_messages))) WHERE (is_object AND (commandCode IS NOT NULL AND commandCode <> '') AND (hardwareKey IS NOT NULL AND hardwareKey <> '') AND coalesce(n_rec > 0, false))),
x AS (SELECT seq, arrived_at, commandCode, hardwareKey, tagRecNums, unnest(recs) AS rec,
             generate_subscripts(recs, 1) - 1 AS pos FROM e), reads AS (
SELECT seq, CAST(pos AS INTEGER) AS pos,
  'M' || lpad(CAST(seq AS VARCHAR), 19, '0') || lpad(CAST(pos AS VARCHAR), 6, '0') AS id,
  strftime(timezone('UTC', arrived_at) + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S.%f') AS read_timestamp,
  hardwareKey, CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.Epc') END AS epc, commandCode, tagRecNums, CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.antNo') END AS antNo,
  CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.Len') END AS len, false AS is_sync, false AS processed
FROM x
), gate_log AS (
  SELECT seq, pos, log_id, rfid_id, warehouse_name, listing_id, hardwareKey, received_at
  FROM tag_log l
  WHERE log_kind = 'large' AND processed = false
    AND NOT EXISTS (SELECT 1 FROM processed_ledger p WHERE p.log_id = l.log_id AND p.log_type = 'receiving')
  UNION ALL
  SELECT (SELECT max(seq) FROM tag_log) + row_number() OVER (ORDER BY r.seq, r.pos), r.pos, r.id, r.epc,
         s.warehouse_name, s.listing_id, r.hardwareKey, strptime(r.read_timestamp, '%Y-%m-%dT%H:%M:%S.%f')
  FROM reads r LEFT JOIN reader_sites s ON r.hardwareKey = s.hardwareKey
), win AS (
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
FROM tag_inventory i LEFT JOIN win w ON i.rfid_id = w.rfid_id

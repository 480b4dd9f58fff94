-- Inventory tags not seen within 30 days before 2026-07-05 09:00 local.
WITH seen AS (
  SELECT rfid_id, max(t) AS last_seen FROM (
    SELECT rfid_id, received_at AS t FROM tag_log
    UNION ALL SELECT epc, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) FROM tag_reads)
  WHERE t IS NOT NULL AND t <= TIMESTAMP '2026-07-05 09:00:00' GROUP BY rfid_id),
inv AS (SELECT rfid_id, min(status) AS status, min(wh_name) AS wh_name FROM tag_inventory GROUP BY rfid_id)
SELECT inv.rfid_id, s.last_seen, inv.status, inv.wh_name FROM inv LEFT JOIN seen s ON inv.rfid_id = s.rfid_id
WHERE s.last_seen IS NULL OR s.last_seen < TIMESTAMP '2026-07-05 09:00:00' - INTERVAL 30 DAY

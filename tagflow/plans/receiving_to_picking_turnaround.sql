-- Hours from each picking row back to the tag's latest receipt.
WITH p AS (SELECT seq, rfid_id, received_at FROM tag_log WHERE log_kind = 'picking' AND (rfid_id IS NOT NULL AND rfid_id <> '')),
r AS (SELECT rfid_id, received_at FROM tag_log WHERE log_kind IN ('small', 'large'))
SELECT p.seq, p.rfid_id, p.received_at, max(r.received_at) AS last_received,
  (epoch_us(p.received_at) - epoch_us(max(r.received_at))) / 3600000000.0 AS hours
FROM p LEFT JOIN r ON r.rfid_id = p.rfid_id AND r.received_at <= p.received_at
GROUP BY p.seq, p.rfid_id, p.received_at

-- Picking rows, tags and sessions per listing and day.
SELECT listing_id, CAST(received_at AS DATE) AS day, count(*) AS rows,
  count(DISTINCT CASE WHEN (rfid_id IS NOT NULL AND rfid_id <> '') THEN rfid_id END) AS tags, count(DISTINCT log_id) AS sessions
FROM tag_log WHERE log_kind = 'picking' GROUP BY ALL

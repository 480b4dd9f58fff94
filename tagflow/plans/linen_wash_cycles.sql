-- Trips out and back per tag: picking rows take it out, all others bring it in.
WITH r AS (SELECT *, log_kind = 'picking' AS is_out,
    lag(log_kind = 'picking', 1, false) OVER (PARTITION BY rfid_id ORDER BY received_at, seq) AS was_out
  FROM tag_log WHERE rfid_id <> '' AND listing_id <> '' AND warehouse_name <> '' AND received_at IS NOT NULL),
c AS (SELECT rfid_id, is_out, received_at, lead(received_at) OVER (PARTITION BY rfid_id ORDER BY received_at, seq) AS until
  FROM r WHERE is_out <> was_out)
SELECT t.rfid_id, count(c.until) FILTER (c.is_out) AS cycles,
  coalesce(sum(date_diff('microsecond', c.received_at, c.until)) FILTER (c.is_out), 0) / 3.6e9 AS hours_out,
  max(c.until) FILTER (c.is_out) AS last_returned,
  max(c.received_at) FILTER (c.is_out AND c.until IS NULL) AS out_since
FROM (SELECT DISTINCT rfid_id FROM r) t LEFT JOIN c ON c.rfid_id = t.rfid_id GROUP BY t.rfid_id

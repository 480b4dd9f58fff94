-- Each tag's logged history.
SELECT rfid_id, count(*) AS rows, min(received_at) AS first_seen, max(received_at) AS last_seen,
  count(*) FILTER (WHERE log_kind = 'small') AS small_rows, count(*) FILTER (WHERE log_kind = 'picking') AS picking_rows,
  count(*) FILTER (WHERE log_kind = 'large') AS large_rows,
  count(DISTINCT CASE WHEN (warehouse_name IS NOT NULL AND warehouse_name <> '') THEN warehouse_name END) AS warehouses,
  count(DISTINCT CASE WHEN (listing_id IS NOT NULL AND listing_id <> '') THEN listing_id END) AS listings,
  count(DISTINCT log_id) AS submissions
FROM tag_log WHERE (rfid_id IS NOT NULL AND rfid_id <> '') GROUP BY rfid_id

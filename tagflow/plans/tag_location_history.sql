-- Stays of each tag: consecutive valid log rows in one place and status, up to the next stay.
WITH seen AS (
  SELECT rfid_id, received_at, CASE WHEN log_kind = 'picking' THEN 'Picking' ELSE 'receiving' END AS status,
         warehouse_name AS wh_name, listing_id
  FROM tag_log WHERE rfid_id <> '' AND listing_id <> '' AND warehouse_name <> ''
  QUALIFY row_number() OVER (PARTITION BY rfid_id, received_at ORDER BY seq DESC) = 1
), starts AS (
  SELECT * FROM seen
  QUALIFY (status, wh_name, listing_id) IS DISTINCT FROM
          lag((status, wh_name, listing_id)) OVER (PARTITION BY rfid_id ORDER BY received_at)
)
SELECT rfid_id, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY rfid_id ORDER BY received_at) AS valid_to,
       status, wh_name, listing_id
FROM starts

-- Tags at each warehouse at the end of every day, by looking each tag up on each day.
WITH valid AS (
  SELECT *, CAST(received_at AS DATE) AS day FROM tag_log WHERE rfid_id <> '' AND listing_id <> '' AND warehouse_name <> ''
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM valid
), ends AS (
  SELECT rfid_id, day, CASE WHEN log_kind <> 'picking' THEN warehouse_name END AS wh FROM valid
  QUALIFY row_number() OVER (PARTITION BY rfid_id, day ORDER BY received_at DESC, seq DESC) = 1
), state AS (
  SELECT t.rfid_id, d.day, e.wh
  FROM days d CROSS JOIN (SELECT DISTINCT rfid_id FROM valid) t
  ASOF JOIN ends e ON e.rfid_id = t.rfid_id AND d.day >= e.day
), moved AS (
  SELECT *, lag(wh) OVER (PARTITION BY rfid_id ORDER BY day) AS before FROM state
), sides AS (
  SELECT wh AS warehouse_name, day, 1 AS held, CAST(before IS DISTINCT FROM wh AS INT) AS came, 0 AS went
  FROM moved WHERE wh IS NOT NULL
  UNION ALL
  SELECT before, day, 0, 0, 1 FROM moved WHERE before IS NOT NULL AND before IS DISTINCT FROM wh
)
SELECT warehouse_name, day, CAST(sum(held) AS BIGINT) AS on_hand, CAST(sum(came) AS BIGINT) AS arrived,
       CAST(sum(went) AS BIGINT) AS departed
FROM sides GROUP BY ALL

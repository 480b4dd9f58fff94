-- Tags, distinct tags and repeated-tag rows per submission.
WITH g AS (SELECT log_kind, log_id, rfid_id, count(*) AS n, min(received_at) AS f FROM tag_log GROUP BY ALL)
SELECT log_kind, log_id, CAST(sum(n) AS BIGINT) AS tags, count(rfid_id) AS distinct_tags,
  CAST(coalesce(sum(n) FILTER (WHERE rfid_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS repeated_tags,
  min(f) AS first_received
FROM g GROUP BY log_kind, log_id

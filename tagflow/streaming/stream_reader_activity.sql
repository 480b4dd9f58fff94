-- Reads, tags and empty-epc reads per reader and five-minute window.
WITH r AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, read_time) AS window_start FROM (SELECT *, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS read_time FROM tag_reads) WHERE read_time IS NOT NULL)
SELECT hardwareKey, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS reads,
  count(DISTINCT CASE WHEN (epc IS NOT NULL AND epc <> '') THEN epc END) AS tags, count(*) FILTER (WHERE NOT (epc IS NOT NULL AND epc <> '')) AS null_epc
FROM r GROUP BY hardwareKey, window_start

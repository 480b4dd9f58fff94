-- Newest read per reader and tag over all staged reads.
WITH r AS (SELECT *, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS read_time FROM tag_reads)
SELECT hardwareKey, epc,
  arg_max_null(seq, (read_time IS NOT NULL, read_time, seq)) AS seq,
  arg_max_null(id, (read_time IS NOT NULL, read_time, seq)) AS id,
  max(read_time) AS read_time, count(*) AS reads
FROM r GROUP BY hardwareKey, epc

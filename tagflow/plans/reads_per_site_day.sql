-- Reads, tags and readers per warehouse and day.
SELECT s.warehouse_name, CAST(r.read_time AS DATE) AS day, count(*) AS reads,
  count(DISTINCT CASE WHEN (r.epc IS NOT NULL AND r.epc <> '') THEN r.epc END) AS tags, count(DISTINCT r.hardwareKey) AS readers
FROM (SELECT *, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS read_time FROM tag_reads) r LEFT JOIN reader_sites s ON r.hardwareKey = s.hardwareKey WHERE r.read_time IS NOT NULL GROUP BY ALL

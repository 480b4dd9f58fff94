-- Reads, tags, bursts and top-tag share per reader and hour.
WITH r AS (SELECT *, date_trunc('hour', read_time) AS hour FROM (SELECT *, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS read_time FROM tag_reads) WHERE read_time IS NOT NULL),
e AS (SELECT hardwareKey, hour, epc, count(*) AS n FROM r GROUP BY ALL),
a AS (SELECT hardwareKey, hour, CAST(sum(n) AS BIGINT) AS reads, count(*) FILTER (WHERE (epc IS NOT NULL AND epc <> '')) AS tags,
        max(n) FILTER (WHERE (epc IS NOT NULL AND epc <> '')) AS top FROM e GROUP BY ALL),
b AS (SELECT hardwareKey, hour, count(DISTINCT read_timestamp) AS bursts FROM r GROUP BY ALL)
SELECT a.hardwareKey, a.hour, a.reads, a.tags, b.bursts, coalesce(a.top / a.reads, 0.0) AS gate_share
FROM a JOIN b ON a.hardwareKey = b.hardwareKey AND a.hour = b.hour

-- Messages per reader and outcome, their records, and wrong declared counts.
WITH e AS (SELECT *, CASE WHEN NOT is_object THEN 'not json' WHEN NOT (is_object AND (commandCode IS NOT NULL AND commandCode <> '') AND (hardwareKey IS NOT NULL AND hardwareKey <> '') AND coalesce(n_rec > 0, false)) THEN 'missing fields' ELSE 'ok' END AS reason,
                  CASE WHEN is_object THEN coalesce(n_rec, 0) ELSE 0 END AS n
           FROM (SELECT seq, arrived_at, body, is_object,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.commandCode') END AS commandCode,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.hardwareKey') END AS hardwareKey,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.tagRecNums') END AS tagRecNums,
   CASE WHEN is_object AND json_type(jbody, '$.tagRecords') = 'ARRAY' THEN json_array_length(jbody, '$.tagRecords') END AS n_rec,
   CASE WHEN is_object AND json_type(jbody, '$.tagRecords') = 'ARRAY' THEN json_extract(jbody, '$.tagRecords[*]') END AS recs
   FROM (SELECT seq, arrived_at, body, jbody, coalesce(json_type(jbody) = 'OBJECT', false) AS is_object
   FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM reader_messages))))
SELECT hardwareKey, reason, count(*) AS messages, CAST(sum(n) AS BIGINT) AS records,
  count(*) FILTER (WHERE is_object AND coalesce(
     (CASE WHEN regexp_full_match(tagRecNums, '[+-]?[0-9]+') THEN TRY_CAST(tagRecNums AS BIGINT) END) <> n, true)) AS count_mismatch
FROM e GROUP BY hardwareKey, reason

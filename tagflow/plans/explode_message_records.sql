-- Every record of every parseable message, accepted or not.
WITH e AS (SELECT * FROM (SELECT seq, arrived_at, body, is_object,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.commandCode') END AS commandCode,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.hardwareKey') END AS hardwareKey,
   CASE WHEN is_object THEN json_extract_string(jbody, '$.tagRecNums') END AS tagRecNums,
   CASE WHEN is_object AND json_type(jbody, '$.tagRecords') = 'ARRAY' THEN json_array_length(jbody, '$.tagRecords') END AS n_rec,
   CASE WHEN is_object AND json_type(jbody, '$.tagRecords') = 'ARRAY' THEN json_extract(jbody, '$.tagRecords[*]') END AS recs
   FROM (SELECT seq, arrived_at, body, jbody, coalesce(json_type(jbody) = 'OBJECT', false) AS is_object
   FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM reader_messages))) WHERE is_object AND coalesce(n_rec > 0, false)),
x AS (SELECT seq, commandCode, hardwareKey, unnest(recs) AS rec, generate_subscripts(recs, 1) - 1 AS pos FROM e)
SELECT seq, CAST(pos AS INTEGER) AS pos, hardwareKey, commandCode, CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.Epc') END AS epc,
  CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.antNo') END AS antNo, CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.Len') END AS len FROM x

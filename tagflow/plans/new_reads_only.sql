-- Staged reads whose id is not among the processed reads' ids, one row per id.
WITH c AS (SELECT * FROM tag_reads t WHERE id IS NOT NULL AND id <> ''
           AND id NOT IN (SELECT id FROM tag_reads WHERE processed = true AND id IS NOT NULL))
SELECT id, min(seq) AS seq, arg_min_null(hardwareKey, seq) AS hardwareKey, arg_min_null(epc, seq) AS epc, count(*) AS copies
FROM c GROUP BY id

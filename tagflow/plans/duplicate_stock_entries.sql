-- Entries saved more than once and whether the copies are identical.
SELECT transaction_id, count(*) AS copies, count(DISTINCT to_json(e)) = 1 AS identical
FROM stock_entries e GROUP BY transaction_id HAVING count(*) > 1

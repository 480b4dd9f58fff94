-- The form with open known-category entries ticked.
SELECT transaction_id, category,
  CASE WHEN NOT (regexp_replace(tick, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NOT DISTINCT FROM '✔️') AND (CASE WHEN category IN ('1_通常入庫', '2_追加発注入庫') THEN 1 WHEN category IN ('3_通常出庫', '4_横持ち出庫', '5_不具合品') THEN -1 END) IS NOT NULL THEN '✔️' ELSE tick END AS tick
FROM stock_entries

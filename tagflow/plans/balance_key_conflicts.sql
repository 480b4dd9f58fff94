-- Balance keys held by several rows, or SKU ids outside the map.
SELECT listing_id, SKU, count(*) AS rows, CAST(coalesce(sum(coalesce(current_quantity, 0)), 0) AS BIGINT) AS total,
  count(*) FILTER (WHERE current_quantity IS NULL) AS null_quantities,
  SKU IN ('402117', '402118', '402119', '402131', '402132', '402141', '402142', '402150') AS mapped
FROM stock_balances GROUP BY listing_id, SKU
HAVING count(*) > 1 OR NOT (SKU IN ('402117', '402118', '402119', '402131', '402132', '402141', '402142', '402150'))

WITH @staged_lines@
SELECT item_id,
       CAST(count(*) FILTER (WHERE status = 'shipped') AS BIGINT) AS shipped_lines,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_lines,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS DOUBLE) / count(*) AS refund_rate
FROM staged_orders
WHERE status IN ('shipped', 'refunded')
GROUP BY item_id

WITH @staged_lines@
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_orders
FROM staged_orders WHERE status = 'shipped'
GROUP BY customer_id

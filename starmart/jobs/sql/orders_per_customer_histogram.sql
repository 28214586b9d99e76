WITH @staged_lines@,
totals AS (
    SELECT customer_id, count(*) AS total_orders FROM staged_orders
    WHERE status = 'shipped' AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(count(*) AS BIGINT) AS customers
FROM totals GROUP BY total_orders

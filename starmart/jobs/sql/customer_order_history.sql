WITH @staged_lines@
SELECT customer_id,
       min(date_time) FILTER (WHERE status = 'shipped') AS first_order,
       max(date_time) FILTER (WHERE status = 'shipped') AS last_order,
       CAST(count(*) FILTER (WHERE status = 'shipped') AS BIGINT) AS shipped_lines,
       CAST(count(DISTINCT item_id) FILTER (WHERE status = 'shipped') AS BIGINT) AS distinct_items,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE status = 'shipped'), 0) AS DECIMAL(24,2)) AS revenue,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_lines
FROM staged_orders
WHERE customer_id IS NOT NULL AND status IN ('shipped', 'refunded')
GROUP BY customer_id

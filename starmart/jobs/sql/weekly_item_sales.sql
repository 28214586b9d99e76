WITH @staged_lines@
SELECT CAST(isoyear(date_time) AS INT) AS iso_year, CAST(week(date_time) AS INT) AS week, item_id,
       CAST(count(*) FILTER (WHERE status = 'shipped') AS BIGINT) AS shipped_lines,
       CAST(coalesce(sum(quantity) FILTER (WHERE status = 'shipped'), 0) AS BIGINT) AS shipped_quantity,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE status = 'shipped'), 0) AS DECIMAL(24,2)) AS shipped_revenue,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_lines,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(24,2)) AS refunded_revenue
FROM staged_orders
WHERE date_time IS NOT NULL AND status IN ('shipped', 'refunded')
GROUP BY 1, 2, 3

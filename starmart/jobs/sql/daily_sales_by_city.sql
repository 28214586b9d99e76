WITH @staged_lines@
SELECT CAST(date_time AS DATE) AS sale_date, city_id,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(24,2)) AS revenue
FROM staged_orders
WHERE status = 'shipped' AND date_time IS NOT NULL
GROUP BY 1, 2

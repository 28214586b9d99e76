WITH @staged_lines@
SELECT customer_id, item_id, CAST(week(date_time) AS INT) AS week_number,
       CAST(count(*) AS BIGINT) AS orders_in_week,
       CAST(sum(payment_amount) AS DECIMAL(24,2)) AS weekly_revenue
FROM staged_orders WHERE status = 'shipped'
GROUP BY 1, 2, 3

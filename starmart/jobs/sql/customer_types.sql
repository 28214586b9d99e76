WITH @staged_lines@,
weekly AS (
    SELECT CAST(week(date_time) AS INT) AS week_number, item_id, customer_id,
           sum(payment_amount) AS weekly_revenue
    FROM staged_orders WHERE status = 'shipped' AND customer_id IS NOT NULL
    GROUP BY 1, 2, 3
),
totals AS (
    SELECT customer_id, count(*) AS total_orders FROM staged_orders
    WHERE status = 'shipped' AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT w.week_number, w.item_id, w.customer_id, CAST(w.weekly_revenue AS DECIMAL(24,2)) AS weekly_revenue,
       CASE WHEN t.total_orders = 1 THEN 'new' ELSE 'returning' END AS customer_type
FROM weekly w JOIN totals t USING (customer_id)

WITH @staged_lines@,
buyer_weeks AS (
    SELECT CAST(month(date_time) AS INT) AS period_id, item_id, customer_id,
           sum(payment_amount) AS revenue
    FROM staged_orders WHERE status = 'shipped' AND customer_id IS NOT NULL
    GROUP BY 1, 2, 3
),
history AS (
    SELECT customer_id, count(*) AS shipped_lines FROM staged_orders
    WHERE status = 'shipped' AND customer_id IS NOT NULL GROUP BY 1
),
refunds AS (
    SELECT CAST(month(date_time) AS INT) AS period_id, count(DISTINCT customer_id) AS n
    FROM staged_orders WHERE status = 'refunded' GROUP BY 1
),
per_item AS (
    SELECT b.period_id, b.item_id,
           count(*) FILTER (WHERE h.shipped_lines = 1) AS new_customers_count,
           count(*) FILTER (WHERE h.shipped_lines > 1) AS returning_customers_count,
           sum(CASE WHEN h.shipped_lines = 1 THEN b.revenue ELSE 0 END) AS new_rev,
           sum(CASE WHEN h.shipped_lines > 1 THEN b.revenue ELSE 0 END) AS ret_rev
    FROM buyer_weeks b JOIN history h ON h.customer_id = b.customer_id
    GROUP BY 1, 2
)
SELECT 'monthly' AS period_name, p.period_id, p.item_id,
       CAST(p.new_customers_count AS BIGINT) AS new_customers_count,
       CAST(p.returning_customers_count AS BIGINT) AS returning_customers_count,
       CAST(coalesce(r.n, 0) AS BIGINT) AS refunded_customer_count,
       CAST(p.new_rev AS DECIMAL(24,2)) AS new_customers_revenue,
       CAST(p.ret_rev AS DECIMAL(24,2)) AS returning_customers_revenue,
       CAST(coalesce(r.n, 0) AS BIGINT) AS customers_refunded
FROM per_item p LEFT JOIN refunds r ON r.period_id = p.period_id

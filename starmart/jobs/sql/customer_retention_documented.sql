WITH @staged_lines@,
lines AS (
    SELECT CAST(isoyear(date_time) AS INT) AS iso_year, CAST(week(date_time) AS INT) AS week,
           customer_id, item_id, status, payment_amount
    FROM staged_orders
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL AND status IN ('shipped', 'refunded')
),
week_type AS (
    SELECT iso_year, week, customer_id,
           CASE WHEN count(*) = 1 THEN 'new' ELSE 'returning' END AS kind
    FROM lines WHERE status = 'shipped' GROUP BY 1, 2, 3
)
SELECT l.iso_year, l.week, l.item_id,
       CAST(count(DISTINCT l.customer_id) FILTER (WHERE l.status = 'shipped' AND t.kind = 'new') AS BIGINT) AS new_customers_count,
       CAST(count(DISTINCT l.customer_id) FILTER (WHERE l.status = 'shipped' AND t.kind = 'returning') AS BIGINT) AS returning_customers_count,
       CAST(count(DISTINCT l.customer_id) FILTER (WHERE l.status = 'refunded') AS BIGINT) AS refunded_customer_count,
       CAST(coalesce(sum(l.payment_amount) FILTER (WHERE l.status = 'shipped' AND t.kind = 'new'), 0) AS DECIMAL(24,2)) AS new_customers_revenue,
       CAST(coalesce(sum(l.payment_amount) FILTER (WHERE l.status = 'shipped' AND t.kind = 'returning'), 0) AS DECIMAL(24,2)) AS returning_customers_revenue,
       CAST(count(*) FILTER (WHERE l.status = 'refunded') AS BIGINT) AS refunds
FROM lines l LEFT JOIN week_type t
  ON t.iso_year = l.iso_year AND t.week = l.week AND t.customer_id = l.customer_id
GROUP BY 1, 2, 3

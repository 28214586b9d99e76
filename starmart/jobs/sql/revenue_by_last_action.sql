WITH @staged_lines@, actions AS (
    SELECT customer_id, date_time AS acted_at, max(action_id) AS action_id
    FROM staged_activity WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
), sales AS (
    SELECT * FROM staged_orders WHERE status = 'shipped' AND date_time IS NOT NULL
), last_actions AS (
    SELECT s.date_time, s.payment_amount, a.action_id, coalesce(a.acted_at > s.date_time - INTERVAL 168 HOUR, false) AS credited
    FROM sales s ASOF LEFT JOIN actions a ON s.customer_id = a.customer_id AND s.date_time >= a.acted_at
)
SELECT CAST(date_time AS DATE) AS order_date, credited, CASE WHEN credited THEN action_id END AS action_id,
       count(*) AS lines, CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(24, 2)) AS revenue
FROM last_actions
GROUP BY 1, 2, 3

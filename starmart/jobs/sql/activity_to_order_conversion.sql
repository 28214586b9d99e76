WITH @staged_lines@, acts AS (
    SELECT CAST(date_time AS DATE) AS activity_date, action_id, customer_id, date_time
    FROM staged_activity
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
)
SELECT activity_date, action_id, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE EXISTS (
           SELECT 1 FROM staged_orders o
           WHERE o.customer_id = acts.customer_id AND o.status = 'shipped'
             AND o.date_time >= acts.date_time AND o.date_time < acts.date_time + INTERVAL 168 HOUR
       )) AS buyers
FROM acts
GROUP BY activity_date, action_id

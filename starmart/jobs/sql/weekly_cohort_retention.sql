WITH @staged_lines@,
weeks AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', date_time) AS DATE) AS week
    FROM staged_orders
    WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
cohort AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INT) AS weeks_since,
       CAST(count(*) AS BIGINT) AS active_customers, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM weeks w JOIN cohort c USING (customer_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2

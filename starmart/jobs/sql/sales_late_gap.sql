WITH @staged_lines@,
days AS (
    SELECT CAST(unnest(generate_series(
        (SELECT min(batch_date) FROM feed_files WHERE kind = 'snapshot'),
        (SELECT max(batch_date) FROM feed_files), INTERVAL 1 DAY)) AS DATE) AS business_date
),
lines AS (
    SELECT CAST(date_time AS DATE) AS d, batch_date, payment_amount FROM staged_orders
    WHERE status = 'shipped' AND date_time IS NOT NULL
)
SELECT days.business_date,
       CAST(count(l.d) FILTER (WHERE l.batch_date <= l.d) AS BIGINT) AS fact_lines,
       CAST(coalesce(sum(l.payment_amount) FILTER (WHERE l.batch_date <= l.d), 0) AS DECIMAL(24,2)) AS fact_revenue,
       CAST(count(l.d) AS BIGINT) AS final_lines,
       CAST(coalesce(sum(l.payment_amount), 0) AS DECIMAL(24,2)) AS final_revenue,
       CAST(count(l.d) - count(l.d) FILTER (WHERE l.batch_date <= l.d) AS BIGINT) AS late_lines
FROM days LEFT JOIN lines l ON l.d = days.business_date
GROUP BY days.business_date

WITH @staged_lines@
SELECT CAST(week(date_time) AS INT) AS week_number,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS refunded_count
FROM staged_orders WHERE status = 'refunded'
GROUP BY 1

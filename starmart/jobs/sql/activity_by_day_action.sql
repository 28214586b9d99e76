WITH @staged_lines@
SELECT CAST(date_time AS DATE) AS activity_date, action_id,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM staged_activity
WHERE date_time IS NOT NULL
GROUP BY 1, 2

WITH @staged_lines@,
lines AS (
    SELECT f.batch_date, l.* FROM order_log_rows l JOIN files f ON f.file_id = l.file_id
    WHERE f.feed = 'user_order_log' AND f.is_latest AND l.uniq_id IS NOT NULL
)
SELECT uniq_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       CAST(count(DISTINCT (date_time, city_id, city_name, customer_id, first_name, last_name,
                            item_id, item_name, quantity, payment_amount, status)) AS BIGINT) AS payloads,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM lines GROUP BY uniq_id HAVING count(*) >= 2

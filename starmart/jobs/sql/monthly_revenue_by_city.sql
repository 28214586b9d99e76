WITH @staged_lines@,
rev AS (
    SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, city_id,
           sum(payment_amount) AS revenue
    FROM staged_orders
    WHERE status = 'shipped' AND date_time IS NOT NULL AND payment_amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, city_id, CAST(revenue AS DECIMAL(24,2)) AS revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM rev

WITH @staged_lines@,
revenue AS (
    SELECT CAST(isoyear(date_time) AS INT) AS iso_year, CAST(week(date_time) AS INT) AS week,
           item_id, sum(payment_amount) AS revenue
    FROM staged_orders
    WHERE status = 'shipped' AND date_time IS NOT NULL AND item_id IS NOT NULL
      AND payment_amount IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT iso_year, week, CAST(rk AS INT) AS rank, item_id, CAST(revenue AS DECIMAL(24,2)) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY iso_year, week ORDER BY revenue DESC, item_id) AS rk
      FROM revenue)
WHERE rk <= 10

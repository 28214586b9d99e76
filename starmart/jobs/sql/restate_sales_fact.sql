WITH @staged_lines@, latest AS (
    SELECT * FROM staged_orders
    QUALIFY uniq_id IS NULL
         OR row_number() OVER (PARTITION BY uniq_id ORDER BY batch_date DESC, file_id DESC) = 1
)
SELECT uniq_id, CAST(strftime(date_time, '%Y%m%d') AS INTEGER) AS date_id,
       item_id, customer_id, city_id, quantity, payment_amount
FROM latest
WHERE status = 'shipped' AND date_time IS NOT NULL

WITH @staged_lines@,
lines AS (SELECT * FROM staged_orders WHERE customer_id IS NOT NULL),
latest AS (
    SELECT customer_id, city_id AS latest_city_id FROM (
        SELECT customer_id, city_id,
               row_number() OVER (PARTITION BY customer_id ORDER BY date_time DESC, city_id DESC) AS rk
        FROM lines WHERE date_time IS NOT NULL AND city_id IS NOT NULL)
    WHERE rk = 1
)
SELECT a.customer_id, CAST(count(DISTINCT a.city_id) AS BIGINT) AS cities,
       max(a.city_id) AS max_city_id, any_value(l.latest_city_id) AS latest_city_id,
       coalesce(max(a.city_id) <> any_value(l.latest_city_id), false) AS differs
FROM lines a LEFT JOIN latest l USING (customer_id)
GROUP BY a.customer_id

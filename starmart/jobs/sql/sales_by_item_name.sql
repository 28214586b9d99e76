WITH @staged_lines@, named AS (
    SELECT *, lag(item_name) OVER (PARTITION BY item_id ORDER BY date_time, file_id, line_no) AS name_before
    FROM staged_orders
    WHERE item_id IS NOT NULL AND item_name IS NOT NULL AND date_time IS NOT NULL
), versions AS (
    SELECT item_id, item_name, date_time AS valid_from, row_number() OVER (PARTITION BY item_id ORDER BY date_time, file_id, line_no) AS version
    FROM named WHERE name_before IS DISTINCT FROM item_name
), starts AS (
    SELECT item_id, valid_from, arg_max(item_name, version) AS item_name, max(version) AS version FROM versions GROUP BY ALL
), sales AS (
    SELECT * FROM staged_orders WHERE status = 'shipped' AND item_id IS NOT NULL AND date_time IS NOT NULL
), current_names AS (
    SELECT item_id, arg_max(item_name, version) AS current_name FROM versions GROUP BY ALL
)
SELECT CAST(date_trunc('month', s.date_time) AS DATE) AS month, s.item_id, v.item_name AS name_then, any_value(c.current_name) AS current_name,
       count(*) AS lines, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(s.payment_amount), 0) AS DECIMAL(24, 2)) AS revenue
FROM sales s
ASOF LEFT JOIN starts v ON s.item_id = v.item_id AND s.date_time >= v.valid_from
LEFT JOIN current_names c ON c.item_id = s.item_id
GROUP BY 1, 2, 3

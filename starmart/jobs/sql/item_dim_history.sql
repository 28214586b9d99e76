WITH @staged_lines@, named AS (
    SELECT *, lag(item_name) OVER (PARTITION BY item_id ORDER BY date_time, file_id, line_no) AS name_before
    FROM staged_orders
    WHERE item_id IS NOT NULL AND item_name IS NOT NULL AND date_time IS NOT NULL
), versions AS (
    SELECT * FROM named WHERE name_before IS DISTINCT FROM item_name
)
SELECT item_id, row_number() OVER item AS version, item_name, date_time AS valid_from,
       lead(date_time) OVER item AS valid_to, lead(date_time) OVER item IS NULL AS is_current
FROM versions
WINDOW item AS (PARTITION BY item_id ORDER BY date_time, file_id, line_no)

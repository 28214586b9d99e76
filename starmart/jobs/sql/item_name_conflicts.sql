WITH @staged_lines@,
spellings AS (
    SELECT DISTINCT 'item' AS entity, item_id AS id, item_name AS name, NULL AS n2, false AS is_customer
    FROM staged_orders WHERE item_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'city', city_id, city_name, NULL, false FROM staged_orders WHERE city_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'customer', customer_id, first_name, last_name, true FROM staged_orders
    WHERE customer_id IS NOT NULL
)
SELECT entity, id, CAST(count(*) AS BIGINT) AS name_count,
       list_sort(list(CASE WHEN is_customer THEN coalesce(name, '') || ' ' || coalesce(n2, '') ELSE name END),
                 'ASC', 'NULLS LAST') AS names
FROM spellings GROUP BY entity, id HAVING count(*) >= 2

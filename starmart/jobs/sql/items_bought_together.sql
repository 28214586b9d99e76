WITH @staged_lines@,
bought AS (
    SELECT DISTINCT customer_id, item_id FROM staged_orders
    WHERE status = 'shipped' AND customer_id IS NOT NULL AND item_id IS NOT NULL
),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item_id <> b.item_id
    GROUP BY ALL
),
ranked AS (
    SELECT p.item_id, p.other_item_id, p.shared_buyers,
           CAST(p.shared_buyers AS DOUBLE) / (x.n + y.n - p.shared_buyers) AS overlap
    FROM pairs p JOIN buyers x ON x.item_id = p.item_id JOIN buyers y ON y.item_id = p.other_item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY overlap DESC, other_item_id) AS rank,
       other_item_id, shared_buyers, overlap
FROM ranked
QUALIFY rank <= 10

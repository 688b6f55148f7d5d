WITH products AS (
    SELECT run_id, product_id,
           coalesce(list(item) FILTER (side = 'before'), []) AS b, coalesce(list(item) FILTER (side = 'after'), []) AS a
    FROM price_item_extract AS item
    WHERE product_id IS NOT NULL
    GROUP BY run_id, product_id
)
SELECT run_id, product_id,
       CASE WHEN len(b) = 0 THEN 'added'
            WHEN len(a) = 0 THEN 'removed'
            WHEN len(b) + len(a) > 2 THEN 'duplicated'
            WHEN b[1].min_price IS DISTINCT FROM a[1].min_price OR b[1].price IS DISTINCT FROM a[1].price
            THEN 'repriced'
            WHEN b[1].offer_id IS DISTINCT FROM a[1].offer_id THEN 'renamed' END AS change_kind,
       len(b) AS before_rows, len(a) AS after_rows,
       if(len(b) * len(a) = 1, a[1].price - b[1].price, NULL)::DECIMAL(18, 2) AS price_change,
       if(len(b) * len(a) = 1, a[1].min_price - b[1].min_price, NULL)::DECIMAL(18, 2) AS min_price_change
FROM products
WHERE change_kind IS NOT NULL

WITH best AS (
    SELECT sku, day, keyword, open_to_cart, rank,
           (row_number() OVER (PARTITION BY sku, day ORDER BY open_to_cart DESC NULLS LAST, keyword))::INT AS top_no
    FROM latest_search_items
    QUALIFY top_no <= 30
)
SELECT *, (row_number() OVER (PARTITION BY sku, day ORDER BY rank NULLS LAST, keyword))::INT AS display_no FROM best

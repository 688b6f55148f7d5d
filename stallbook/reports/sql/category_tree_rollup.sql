WITH RECURSIVE covered (top, node, name) AS (
    SELECT category_id, category_id, category FROM category_tree
    UNION
    SELECT top, category_id, category FROM covered JOIN category_tree ON parent_id = node
)
SELECT category_id, day, tree.category, sum(revenue)::BIGINT AS revenue, count(DISTINCT seller) AS sellers,
       count(DISTINCT name) AS categories
FROM (SELECT DISTINCT top, name FROM covered)
JOIN position_history ON position_history.category = name
JOIN category_tree AS tree ON category_id = top
GROUP BY category_id, day, tree.category

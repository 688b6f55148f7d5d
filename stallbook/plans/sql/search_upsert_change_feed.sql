SELECT n.*, if(s.sku IS NULL, 'insert', 'update') AS action,
       [name FOR name IN [if(n.frequency IS DISTINCT FROM s.frequency, 'frequency', NULL),
                          if(n.rank IS DISTINCT FROM s.rank, 'rank', NULL),
                          if(n.clicks IS DISTINCT FROM s.clicks, 'clicks', NULL),
                          if(n.baskets IS DISTINCT FROM s.baskets, 'baskets', NULL),
                          if(n.orders IS DISTINCT FROM s.orders, 'orders', NULL),
                          if(n.visibility_in_search IS DISTINCT FROM s.visibility_in_search,
                             'visibility_in_search', NULL)]
        IF name IS NOT NULL AND s.sku IS NOT NULL] AS changed_metrics
FROM (SELECT * FROM search_metrics_load EXCEPT SELECT * FROM search_history) AS n
LEFT JOIN search_history AS s ON s.sku = n.sku AND s.keyword = n.keyword AND s.day = n.day

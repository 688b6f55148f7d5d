SELECT keyword, day, sku, rank, count(*) OVER contest AS contenders, row_number() OVER standings AS place,
       first(sku) OVER standings AS leader_sku, first(rank) OVER standings AS leader_rank,
       CASE WHEN sum(clicks) OVER contest > 0 THEN coalesce(clicks, 0) / sum(clicks) OVER contest END AS click_share
FROM search_history
WHERE isfinite(rank) AND rank > 0
WINDOW contest AS (PARTITION BY keyword, day), standings AS (PARTITION BY keyword, day ORDER BY rank, sku)
QUALIFY contenders > 1

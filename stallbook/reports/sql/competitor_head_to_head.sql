SELECT own.seller, other.seller AS rival,
       (row_number() OVER (PARTITION BY own.seller ORDER BY count(*) DESC, other.seller))::INT AS rival_no,
       count(*) AS meetings, count(DISTINCT category) AS categories,
       count(*) FILTER (own.position < other.position) AS wins,
       count(*) FILTER (own.position > other.position) AS losses, max(day) AS last_met
FROM position_history AS own JOIN position_history AS other USING (category, day)
WHERE own.seller <> other.seller
GROUP BY own.seller, other.seller
QUALIFY rival_no <= 5

SELECT day, count(*) AS offers, count(*) FILTER (price_in_display < my_price) AS subsidised,
       count(*) FILTER (price_in_display > my_price) AS marked_up,
       sum(greatest(my_price - price_in_display, 0))::BIGINT AS subsidy_total,
       list(cofinancing ORDER BY cofinancing)[ceil(0.1 * offers)::BIGINT] AS cofinancing_p10,
       list(cofinancing ORDER BY cofinancing)[ceil(0.5 * offers)::BIGINT] AS cofinancing_p50,
       list(cofinancing ORDER BY cofinancing)[ceil(0.9 * offers)::BIGINT] AS cofinancing_p90
FROM offer_history
GROUP BY day

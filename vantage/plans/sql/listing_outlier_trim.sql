WITH listings AS (
    SELECT l_orderkey, l_linenumber, p_size AS area, l_quantity AS rooms, l_discount AS balconies, l_extendedprice AS ceiling_height
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
), limits AS (
    SELECT quantile_disc(area, 0.99) AS area_limit, quantile_disc(rooms, 0.99) AS rooms_limit, quantile_disc(balconies, 0.99) AS balconies_limit,
           quantile_disc(ceiling_height, 0.99) AS highest, quantile_disc(ceiling_height, 0.01) AS lowest FROM listings
)
SELECT listings.* FROM listings, limits
WHERE area < area_limit AND coalesce(rooms < rooms_limit, true) AND coalesce(balconies < balconies_limit, true)
  AND coalesce(ceiling_height < highest AND ceiling_height > lowest, true)

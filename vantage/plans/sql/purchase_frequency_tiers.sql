-- Three equal tiers of frequent buyers by mean days between purchases.
WITH pl AS (SELECT c_custkey AS player, coalesce(c_acctbal > 5000, false) AS payer, c_mktsegment AS race FROM customer),
pu AS (SELECT o_custkey AS player, l_partkey AS item, l_extendedprice AS amount, CAST(l_shipdate AS DATE) AS day
       FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
, known AS (SELECT * FROM pu WHERE amount > 0 AND player IN (SELECT player FROM pl)),
g AS (SELECT player, day - lag(day) OVER (PARTITION BY player ORDER BY day) AS gap FROM known),
per AS (SELECT player, count(*) AS purchases, round(avg(gap), 2) AS avg_gap FROM g GROUP BY player HAVING count(*) >= 25),
t AS (SELECT per.*, payer, CAST(ntile(3) OVER (ORDER BY avg_gap NULLS LAST, player) AS INTEGER) AS tier FROM per JOIN pl USING (player))
SELECT tier, count(*) AS players, count(*) FILTER (WHERE payer) AS payers, count(*) FILTER (WHERE payer) / count(*) AS payer_share,
       avg(purchases) AS avg_purchases, avg(avg_gap) AS avg_gap
FROM t GROUP BY tier

-- Positive purchases and spend per player for payers and non-payers.
WITH pl AS (SELECT c_custkey AS player, coalesce(c_acctbal > 5000, false) AS payer, c_mktsegment AS race FROM customer),
pu AS (SELECT o_custkey AS player, l_partkey AS item, l_extendedprice AS amount, CAST(l_shipdate AS DATE) AS day
       FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
, per AS (SELECT player, count(*) FILTER (WHERE amount > 0) AS n, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS a FROM pu GROUP BY 1)
SELECT payer, count(DISTINCT pl.player) AS players, coalesce(sum(n), 0) / count(DISTINCT pl.player) AS avg_purchases,
       coalesce(sum(a), 0) / count(DISTINCT pl.player) AS avg_amount
FROM pl LEFT JOIN per USING (player) GROUP BY payer

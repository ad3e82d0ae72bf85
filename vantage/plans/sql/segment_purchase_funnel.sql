-- Players, buyers, paying buyers and spend ratios per race.
WITH pl AS (SELECT c_custkey AS player, coalesce(c_acctbal > 5000, false) AS payer, c_mktsegment AS race FROM customer),
pu AS (SELECT o_custkey AS player, l_partkey AS item, l_extendedprice AS amount, CAST(l_shipdate AS DATE) AS day
       FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
, per AS (SELECT player, count(*) FILTER (WHERE amount > 0) AS n, sum(amount) AS a FROM pu GROUP BY 1),
j AS (SELECT pl.*, coalesce(n, 0) AS n, a FROM pl LEFT JOIN per USING (player) WHERE race IS NOT NULL),
r AS (SELECT race, count(DISTINCT player) AS players, count(*) FILTER (WHERE n > 0) AS buyers,
             count(*) FILTER (WHERE n > 0 AND payer) AS paying_buyers, CAST(sum(n) AS BIGINT) AS purchases,
             coalesce(sum(a) FILTER (WHERE n > 0), 0) AS total_amount FROM j GROUP BY race)
SELECT *, buyers / nullif(players, 0) AS buy_share, paying_buyers / nullif(buyers, 0) AS pay_share,
       purchases / nullif(buyers, 0) AS purchases_per_buyer, total_amount / nullif(purchases, 0) AS amount_per_purchase,
       total_amount / nullif(buyers, 0) AS amount_per_buyer
FROM r

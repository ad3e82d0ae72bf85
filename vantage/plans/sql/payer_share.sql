-- Players, payers and payer share overall and per race.
WITH pl AS (SELECT c_custkey AS player, coalesce(c_acctbal > 5000, false) AS payer, c_mktsegment AS race FROM customer),
pu AS (SELECT o_custkey AS player, l_partkey AS item, l_extendedprice AS amount, CAST(l_shipdate AS DATE) AS day
       FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS race, count(*) AS players, count(*) FILTER (WHERE payer) AS payers,
       count(*) FILTER (WHERE payer) / count(*) AS payer_share FROM pl
UNION ALL
SELECT 'race', race, count(*), count(*) FILTER (WHERE payer), count(*) FILTER (WHERE payer) / count(*) FROM pl GROUP BY race

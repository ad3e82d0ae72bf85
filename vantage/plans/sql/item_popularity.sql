-- Purchases, buyers and shares per item.
WITH pl AS (SELECT c_custkey AS player, coalesce(c_acctbal > 5000, false) AS payer, c_mktsegment AS race FROM customer),
pu AS (SELECT o_custkey AS player, l_partkey AS item, l_extendedprice AS amount, CAST(l_shipdate AS DATE) AS day
       FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
, known AS (SELECT * FROM pu WHERE amount > 0 AND player IN (SELECT player FROM pl)),
counted AS (SELECT known.*, p_name FROM known JOIN part ON p_partkey = item)
SELECT p_name AS item, count(*) AS purchases, count(DISTINCT player) AS buyers,
       count(*) / (SELECT count(*) FROM counted) AS item_share,
       count(DISTINCT player) / (SELECT count(DISTINCT player) FROM known) AS user_share
FROM counted GROUP BY p_name

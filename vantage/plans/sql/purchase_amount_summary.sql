-- Distribution of purchase amounts including zero-priced purchases.
SELECT count(*) AS purchases, sum(l_extendedprice) AS total, min(l_extendedprice) AS min, max(l_extendedprice) AS max,
       avg(l_extendedprice) AS mean, CAST(quantile_disc(l_extendedprice, 0.5) AS DOUBLE) AS median,
       stddev_samp(l_extendedprice) AS std, count(*) FILTER (WHERE l_extendedprice = 0) AS zero_purchases,
       count(*) FILTER (WHERE l_extendedprice = 0) / count(l_extendedprice) AS zero_share
FROM lineitem

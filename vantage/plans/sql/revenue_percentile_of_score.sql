-- Percentile rank of fixed scores within rouble revenue, ties averaged.
WITH r AS (SELECT revenue FROM ticket_orders WHERE lower(trim(currency_code)) = 'rub'),
s AS (SELECT * FROM (VALUES (0.0), (1.0), (100.0), (1000.0)) AS v(score)),
c AS (SELECT CAST(score AS DOUBLE) AS score, (SELECT count(*) FROM r WHERE revenue < score) AS below,
             (SELECT count(*) FROM r WHERE revenue <= score) AS at_or_below FROM s)
SELECT score, below, at_or_below,
       (below + at_or_below + CASE WHEN at_or_below > below THEN 1 ELSE 0 END) * 50.0 / (SELECT count(revenue) FROM r) AS percentile
FROM c

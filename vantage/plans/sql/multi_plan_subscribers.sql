-- Subscribers listed with more than one plan.
SELECT user_id, count(DISTINCT tariff) AS plans, count(*) AS rows
FROM subscribers GROUP BY user_id HAVING count(DISTINCT tariff) > 1

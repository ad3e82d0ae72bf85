-- Share of subscriber rows without a churn date.
SELECT count(*) AS rows, count(churn_date) AS churned, 1 - count(churn_date) / count(*) AS active_share
FROM subscribers

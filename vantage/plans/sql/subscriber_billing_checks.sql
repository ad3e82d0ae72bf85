WITH checks AS (
    SELECT 'null_age' AS "check", count(*) - count(age) AS failing, count(*) AS total FROM subscribers
    UNION ALL SELECT 'null_churn_date' AS "check", count(*) - count(churn_date) AS failing, count(*) AS total FROM subscribers
    UNION ALL SELECT 'null_city' AS "check", count(*) - count(city) AS failing, count(*) AS total FROM subscribers
    UNION ALL SELECT 'null_first_name' AS "check", count(*) - count(first_name) AS failing, count(*) AS total FROM subscribers
    UNION ALL SELECT 'null_last_name' AS "check", count(*) - count(last_name) AS failing, count(*) AS total FROM subscribers
    UNION ALL SELECT 'null_reg_date' AS "check", count(*) - count(reg_date) AS failing, count(*) AS total FROM subscribers
    UNION ALL SELECT 'null_tariff' AS "check", count(*) - count(tariff) AS failing, count(*) AS total FROM subscribers
    UNION ALL SELECT 'several_plans', count(*) FILTER (plans > 1), count(*)
    FROM (SELECT count(DISTINCT tariff) AS plans FROM subscribers GROUP BY user_id)
    UNION ALL SELECT 'zero_calls', count(*) FILTER (duration = 0), count(*) FROM calls
    UNION ALL SELECT 'zero_sessions', count(*) FILTER (mb_used = 0), count(*) FROM internet_sessions
)
SELECT "check", failing, total, failing / nullif(total, 0) AS share FROM checks

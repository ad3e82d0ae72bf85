WITH texts AS (
    SELECT funding_round_id, raised_amount, regexp_replace(funded_at, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS day
    FROM company_rounds WHERE funding_round_id IS NOT NULL
), rounds AS (
    SELECT max(CASE WHEN regexp_full_match(day, '\d{4}-\d{2}-\d{2}') THEN try_cast(day AS DATE) END) AS day,
           max(raised_amount) AS raised
    FROM texts GROUP BY funding_round_id
)
SELECT year(day)::INT AS year, count(raised) AS rounds, median(raised)::DOUBLE AS median_raised
FROM rounds WHERE day IS NOT NULL GROUP BY 1 HAVING count(raised) > 50

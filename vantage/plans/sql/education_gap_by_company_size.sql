WITH people AS (
    SELECT id, bool_and(institution IS NULL) AS lacks FROM startup_people GROUP BY id
), staff AS (
    SELECT DISTINCT company_id, id FROM startup_people WHERE company_id IS NOT NULL
), companies AS (
    SELECT company_id, count(*) AS staff, avg(lacks::INT) AS gap FROM staff JOIN people USING (id) GROUP BY company_id
)
SELECT size_group, count(company_id) AS companies, avg(gap) AS mean_gap
FROM (VALUES ('single', 1, 1), ('small', 2, 2), ('medium', 3, 10), ('large', 11, NULL)) AS bands (size_group, low, high)
LEFT JOIN companies ON staff >= low AND staff <= coalesce(high, staff)
GROUP BY size_group

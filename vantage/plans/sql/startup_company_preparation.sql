WITH texts AS (
    SELECT coalesce(company_id, company_id_incomplete) AS company_id, investment_rounds, funding_rounds, funding_total, milestones,
           lower(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS name,
           lower(regexp_replace(category_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS category_code,
           lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS status,
           lower(regexp_replace(domain, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS domain,
           lower(regexp_replace(network_username, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS network_username,
           lower(regexp_replace(country_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS country_code,
           regexp_replace(founded_at, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS founded,
           regexp_replace(closed_at, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS closed
    FROM company_rounds
)
SELECT company_id, max(name) AS name, max(category_code) AS category_code, max(status) AS status,
       max(CASE WHEN regexp_full_match(founded, '\d{4}-\d{2}-\d{2}') THEN try_cast(founded AS DATE) END) AS founded_at,
       max(CASE WHEN regexp_full_match(closed, '\d{4}-\d{2}-\d{2}') THEN try_cast(closed AS DATE) END) AS closed_at,
       max(domain) AS domain, max(network_username) AS network_username, max(country_code) AS country_code,
       max(investment_rounds) AS investment_rounds, max(funding_rounds) AS funding_rounds, max(funding_total) AS funding_total,
       max(milestones) AS milestones
FROM texts WHERE company_id IS NOT NULL GROUP BY company_id

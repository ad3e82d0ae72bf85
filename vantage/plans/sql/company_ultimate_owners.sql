WITH RECURSIVE deals AS (
    SELECT *, regexp_replace(acquired_at, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS day
    FROM acquisitions WHERE acquiring_company_id <> acquired_company_id
), ordered AS (
    SELECT acquired_company_id AS company_id, acquiring_company_id AS owner_id,
           row_number() OVER (PARTITION BY acquired_company_id
                              ORDER BY CASE WHEN regexp_full_match(day, '\d{4}-\d{2}-\d{2}') THEN try_cast(day AS DATE) END DESC NULLS LAST, id DESC) AS place
    FROM deals
), owners AS (
    SELECT company_id, owner_id FROM ordered WHERE place = 1
), paths AS (
    SELECT company_id, owner_id, owner_id AS top, [company_id] AS path FROM owners
    UNION ALL
    SELECT p.company_id, p.owner_id, o.owner_id, list_append(p.path, p.top)
    FROM paths p JOIN owners o ON o.company_id = p.top WHERE NOT list_contains(p.path, p.top)
), whole AS (
    SELECT company_id, owner_id, max_by(top, len(path)) AS top, max_by(path, len(path)) AS path FROM paths GROUP BY ALL
), ends AS (
    SELECT company_id, owner_id, list_append(path, top) AS path,
           coalesce(list_min(path[nullif(list_position(path, top), 0):]), top) AS ultimate_owner_id
    FROM (SELECT company_id, owner_id, top, path, list_contains(path, top) AS circle FROM whole) WHERE circle
    UNION ALL
    SELECT company_id, owner_id, list_append(path, top), top FROM whole WHERE NOT list_contains(path, top)
)
SELECT company_id, owner_id, ultimate_owner_id, list_position(path, ultimate_owner_id) - 1 AS links FROM ends

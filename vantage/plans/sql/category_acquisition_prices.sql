WITH categories AS (
    SELECT coalesce(company_id, company_id_incomplete) AS acquired_company_id,
           max(lower(regexp_replace(category_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS category_code
    FROM company_rounds GROUP BY 1
), prices AS (
    SELECT category_code, count(*) AS deals, quantile_cont(price_amount::DOUBLE, 0.5) AS median_price,
           quantile_cont(price_amount::DOUBLE, 0.25) AS q1, quantile_cont(price_amount::DOUBLE, 0.75) AS q3
    FROM acquisitions JOIN categories USING (acquired_company_id) WHERE category_code IS NOT NULL GROUP BY category_code
)
SELECT *, q3 - q1 AS iqr FROM prices ORDER BY median_price DESC, iqr DESC, category_code LIMIT 7

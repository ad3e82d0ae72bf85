WITH records AS (
    SELECT user_id, date_trunc('month', call_date) AS month, duration::DECIMAL(18, 6) AS minutes, NULL AS mb, NULL AS messages FROM calls
    UNION ALL SELECT user_id, date_trunc('month', session_date), NULL, mb_used, NULL FROM internet_sessions
    UNION ALL SELECT user_id, date_trunc('month', message_date), NULL, NULL, 1 FROM text_messages
), usage AS (
    SELECT user_id, month, coalesce(ceil(sum(minutes)), 0)::DOUBLE AS minutes, coalesce(sum(mb), 0) AS mb, coalesce(sum(messages), 0) AS messages
    FROM records GROUP BY 1, 2
), users AS (
    SELECT user_id, min(tariff) AS own FROM subscribers GROUP BY 1
    HAVING count(DISTINCT tariff) = 1 AND count(churn_date) = 0 AND min(tariff) IN (SELECT tariff_name FROM tariffs)
), costs AS (
    SELECT user_id, own, tariff_name, count(*) AS months,
           sum(rub_monthly_fee::DOUBLE + greatest(minutes - minutes_included, 0) * rub_per_minute::DOUBLE
               + greatest(mb - mb_per_month_included, 0) / 1024 * rub_per_gb::DOUBLE
               + greatest(messages - messages_included, 0) * rub_per_message::DOUBLE) AS cost
    FROM usage JOIN users USING (user_id) CROSS JOIN tariffs GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(cost, 6), tariff_name <> own, tariff_name) AS place FROM costs
)
SELECT o.user_id, o.own AS tariff, o.months, o.cost AS current_cost, b.tariff_name AS best_tariff, b.cost AS best_cost,
       CASE WHEN b.tariff_name = b.own THEN 0 ELSE greatest(o.cost - b.cost, 0) END AS saving
FROM costs o JOIN ranked b ON b.user_id = o.user_id AND b.place = 1 WHERE o.tariff_name = o.own

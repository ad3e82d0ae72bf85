-- Participants, registered participants and the registration time span per shop test.
WITH p AS (SELECT DISTINCT ab_test, user_id FROM test_participants),
r AS (SELECT user_id, min(event_dt) AS f, max(event_dt) AS l FROM shop_events WHERE event_name = 'registration' GROUP BY 1)
SELECT ab_test, count(*) AS participants, count(f) AS registered, min(f) AS first_registration, max(l) AS last_registration
FROM p LEFT JOIN r USING (user_id) GROUP BY ab_test

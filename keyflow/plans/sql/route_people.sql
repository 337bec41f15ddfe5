-- Person events routed by exact sex value.
SELECT event_id, id, name, sex,
       CASE WHEN sex = 'women' THEN 'main' WHEN sex = 'man' THEN 'fu' ELSE 'suTag' END AS route
FROM person_events

-- Person descriptions with their route.
SELECT event_id, CASE WHEN sex = 'women' THEN 'main' WHEN sex = 'man' THEN 'fu' ELSE 'suTag' END AS route,
       'id:' || id || '名字:' || name || '性别:' || coalesce(sex, 'null') AS message
FROM person_events

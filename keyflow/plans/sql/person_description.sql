-- Each person event as its description text.
SELECT event_id, 'id:' || id || '名字:' || name || '性别:' || coalesce(sex, 'null') AS message FROM person_events

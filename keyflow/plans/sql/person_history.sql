WITH events AS (SELECT DISTINCT event_id, id, name, sex, received_at FROM person_events),
marked AS (SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR sex IS DISTINCT FROM lag(sex) OVER w AS changed
           FROM events WINDOW w AS (PARTITION BY id ORDER BY received_at, event_id)),
numbered AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY received_at, event_id) AS version FROM marked),
versions AS (SELECT id, version, arg_min(event_id, (received_at, event_id)) AS first_event_id, min(received_at) AS valid_from, count(*) AS n_events FROM numbered GROUP BY id, version)
SELECT v.id, first_event_id, e.name, e.sex, valid_from, lead(valid_from) OVER (PARTITION BY v.id ORDER BY version) AS valid_to, v.n_events
FROM versions v JOIN events e ON e.event_id = v.first_event_id

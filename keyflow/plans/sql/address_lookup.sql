-- Person events with one address and the description with the address appended.
WITH a AS (SELECT id, min(address) AS address FROM addresses GROUP BY id)
SELECT p.event_id, p.id, a.id IS NOT NULL AS matched, a.address,
       'id:' || p.id || '名字:' || p.name || '性别:' || coalesce(p.sex, 'null') || '地址:'
       || CASE WHEN a.id IS NULL THEN '' ELSE coalesce(a.address, 'null') END AS message
FROM person_events p LEFT JOIN a ON p.id = a.id

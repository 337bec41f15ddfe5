-- Cancellable per-person alerts enriched with the person's address.
WITH RECURSIVE e AS (
  SELECT id, (epoch_us(received_at) // 1000) AS t, sex = 'man' AS arm,
         row_number() OVER (PARTITION BY id ORDER BY (epoch_us(received_at) // 1000), event_id) AS rn
  FROM person_events WHERE sex IN ('man', 'women')
), s(id, rn, timers, slot, t) AS (
  SELECT DISTINCT id, 0::BIGINT, []::BIGINT[], NULL::BIGINT, NULL::BIGINT FROM e
  UNION ALL
  SELECT e.id, e.rn,
         CASE WHEN e.arm THEN list_distinct(list_append(s.timers, e.t + 5000))
              WHEN s.slot IS NOT NULL
                   AND len(list_filter(s.timers, lambda x: x > s.t AND x <= e.t)) = 0
                THEN list_filter(s.timers, lambda x: x <> s.slot)
              ELSE s.timers END,
         CASE WHEN e.arm THEN e.t + 5000 END, e.t
  FROM s JOIN e ON e.id = s.id AND e.rn = s.rn + 1
), f AS (SELECT id, unnest(arg_max(timers, rn)) AS fire_ms FROM s GROUP BY id),
a AS (SELECT id, min(address) AS address FROM addresses GROUP BY id)
SELECT f.id, f.fire_ms, a.id IS NOT NULL AS matched, a.address,
       '触发时间:' || strftime(epoch_ms(f.fire_ms), '%Y-%m-%d %H:%M:%S') || 'key值' || f.id || '地址:'
       || CASE WHEN a.id IS NULL THEN '' ELSE coalesce(a.address, 'null') END AS message
FROM f LEFT JOIN a ON f.id = a.id

-- The cancellable per-id alert over parsed people lines, on arrival time.
WITH RECURSIVE p AS (SELECT line_id, received_at, id, f[3] AS sex FROM (
  SELECT line_id, received_at, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS id
  FROM (SELECT line_id, received_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM raw_lines WHERE feed = 'people'))
  WHERE len(f) >= 3 AND id IS NOT NULL),
e AS (
  SELECT id, (epoch_us(received_at) // 1000) AS t, sex = 'man' AS arm,
         row_number() OVER (PARTITION BY id ORDER BY (epoch_us(received_at) // 1000), line_id) AS rn
  FROM p WHERE sex IN ('man', 'women')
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
), f AS (SELECT id, unnest(arg_max(timers, rn)) AS fire_ms FROM s GROUP BY id)
SELECT id, fire_ms, '触发时间:' || strftime(epoch_ms(fire_ms), '%Y-%m-%d %H:%M:%S') || 'key值' || id AS message
FROM f

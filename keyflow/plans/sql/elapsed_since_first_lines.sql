-- For every later arrival line of a name, ms since the name's first arrival line.
WITH v AS (SELECT line_id, received_at, f[2] AS name FROM (
  SELECT line_id, received_at, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS INTEGER) AS id
  FROM (SELECT line_id, received_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM raw_lines WHERE feed = 'arrivals'))
  WHERE len(f) >= 2 AND id IS NOT NULL)
SELECT line_id, name, t - t0 AS elapsed_ms,
       '前：' || strftime(epoch_ms(t0), '%Y-%m-%d %H:%M:%S') AS before,
       '后：' || strftime(epoch_ms(t), '%Y-%m-%d %H:%M:%S') AS after
FROM (SELECT line_id, name, (epoch_us(received_at) // 1000) AS t,
             first_value((epoch_us(received_at) // 1000)) OVER w AS t0, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY name ORDER BY received_at, line_id))
WHERE rn > 1

-- Longest call per station and 10 s window sliding every 5 s, from the comma call feed.
WITH c AS (SELECT line_id, received_at, f[1] AS sid, f[2] AS call_out, f[3] AS call_in, f[4] AS call_type,
                  call_time, duration FROM (
  SELECT line_id, received_at, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS call_time, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS duration
  FROM (SELECT line_id, received_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM raw_lines WHERE feed = 'calls_csv'))
  WHERE len(f) >= 6 AND call_time IS NOT NULL AND duration IS NOT NULL)
SELECT sid, s AS window_start, s + 10000 AS window_end, line_id, call_time, duration,
       '窗口范围是： ' || s || '----' || (s + 10000) || chr(10) || '通话日志:StationLog(' || sid || ','
       || call_out || ',' || call_in || ',' || call_type || ',' || call_time || ',' || duration || ')' AS message
FROM (SELECT c.*, (floor(call_time / 5000)::BIGINT - i) * 5000 AS s FROM c, range(2) r(i))
QUALIFY row_number() OVER (PARTITION BY sid, s ORDER BY duration DESC, received_at DESC, line_id DESC) = 1

-- Call reports from the space-delimited call feed.
WITH c AS (SELECT line_id, f[2] AS call_out, f[3] AS call_in, call_time, duration,
                  TRY_CAST(call_time + duration * 1000 AS BIGINT) AS end_ms FROM (
  SELECT line_id, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS call_time, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS HUGEINT) AS duration
  FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM raw_lines WHERE feed = 'calls'))
  WHERE len(f) >= 6 AND call_time IS NOT NULL AND TRY_CAST(duration AS BIGINT) IS NOT NULL AND f[3] <> 'n')
SELECT line_id, call_out, call_in, call_time AS start_ms, end_ms,
       '主叫号码:' || call_out || ',被叫号码:' || call_in || ',呼叫起始时 间:'
       || strftime(epoch_ms(call_time), '%Y-%m-%d %H:%M:%S') || ',呼叫结束时间:'
       || strftime(epoch_ms(end_ms), '%Y-%m-%d %H:%M:%S') AS message
FROM c WHERE call_time BETWEEN -62135596800000 AND 253402300799999 AND end_ms BETWEEN -62135596800000 AND 253402300799999

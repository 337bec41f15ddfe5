-- Typed call records from the comma-delimited call feed.
SELECT line_id, f[1] AS sid, f[2] AS call_out, f[3] AS call_in, f[4] AS call_type, call_time, duration FROM (
  SELECT line_id, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS call_time, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS duration
  FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM raw_lines WHERE feed = 'calls_csv'))
WHERE len(f) >= 6 AND call_time IS NOT NULL AND duration IS NOT NULL

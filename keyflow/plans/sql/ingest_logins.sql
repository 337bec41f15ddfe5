-- Typed login records with a 32-bit id from the login feed.
SELECT line_id, id, f[2] AS state, f[3] AS name FROM (
  SELECT line_id, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS INTEGER) AS id FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM raw_lines WHERE feed = 'logins'))
WHERE len(f) >= 3 AND id IS NOT NULL

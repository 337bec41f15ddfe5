-- Parsed people lines with the address appended to the description.
WITH p AS (SELECT line_id, id, f[2] AS name, f[3] AS sex FROM (
  SELECT line_id, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS id FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM raw_lines WHERE feed = 'people'))
  WHERE len(f) >= 3 AND id IS NOT NULL),
a AS (SELECT id, min(address) AS address FROM addresses GROUP BY id)
SELECT p.line_id, p.id, a.id IS NOT NULL AS matched, a.address,
       'id:' || p.id || '名字:' || p.name || '性别:' || p.sex || '地址:'
       || CASE WHEN a.id IS NULL THEN '' ELSE coalesce(a.address, 'null') END AS message
FROM p LEFT JOIN a ON p.id = a.id

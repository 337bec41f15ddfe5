-- Name and birthday report from the birthday feed.
SELECT line_id, f[2] AS name, timezone('UTC', epoch_ms(ms)) AS birthday,
       '名字:' || f[2] || '生日：' || strftime(epoch_ms(ms), '%Y 年 %m 月 %d日 %H:%M:%S') AS message FROM (
  SELECT line_id, f, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS id, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS BIGINT) AS ms
  FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM raw_lines WHERE feed = 'birthdays'))
WHERE len(f) >= 4 AND id IS NOT NULL AND ms BETWEEN -62135596800000 AND 253402300799999

-- Longest call per station and 10 s window sliding every 5 s, with the window report.
SELECT sid, s AS window_start, s + 10000 AS window_end, call_id, call_out, call_in, call_type,
       call_time, duration,
       '窗口范围是： ' || s || '----' || (s + 10000) || chr(10) || '通话日志:StationLog(' || sid || ','
       || call_out || ',' || call_in || ',' || coalesce(call_type, 'null') || ',' || call_time || ','
       || duration || ')' AS message
FROM (SELECT c.*, (floor(call_time / 5000)::BIGINT - i) * 5000 AS s
      FROM station_calls c, range(2) r(i) WHERE duration IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY sid, s ORDER BY duration DESC, received_at DESC, call_id DESC) = 1

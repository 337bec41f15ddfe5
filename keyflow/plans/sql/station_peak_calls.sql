WITH calls AS (SELECT DISTINCT call_id, sid, call_time AS s, call_time + duration * 1000 AS e FROM station_calls WHERE duration > 0),
load AS (SELECT a.sid, a.s, count(*) AS n FROM (SELECT DISTINCT sid, s FROM calls) a JOIN calls b ON a.sid = b.sid AND b.s <= a.s AND a.s < b.e GROUP BY ALL)
SELECT sid, max(n) AS peak_calls, arg_min(s, (-n, s)) AS peak_ms FROM load GROUP BY sid

-- Calls per station in 5 s tumbling windows of call time.
SELECT sid, s AS window_start, s + 5000 AS window_end, count(*) AS n
FROM (SELECT sid, floor(call_time / 5000)::BIGINT * 5000 AS s FROM station_calls)
GROUP BY sid, s

WITH calls AS (SELECT DISTINCT call_id, sid, call_time, received_at FROM station_calls),
lags AS (SELECT sid, max(call_time) OVER (ORDER BY received_at, call_id ROWS UNBOUNDED PRECEDING) - call_time AS lag FROM calls)
SELECT sid, count(*) AS n_calls, count(*) FILTER (lag > 3000) AS n_late,
       list_sort(list(lag))[CAST((count(*) * 99 + 99) // 100 AS BIGINT)] AS p99_lag_ms, max(lag) AS max_lag_ms
FROM lags GROUP BY sid

-- Calls labelled even or odd by duration.
SELECT call_id, duration, CASE WHEN duration % 2 = 0 THEN '偶数' ELSE '奇数' END AS parity
FROM station_calls WHERE duration IS NOT NULL

-- Call records delivered more than once, with the number of copies.
SELECT call_id, sid, count(*) AS copies FROM station_calls GROUP BY call_id, sid HAVING count(*) > 1

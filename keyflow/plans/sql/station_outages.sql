WITH calls AS (SELECT DISTINCT call_id, sid, call_out, call_type = 'ok' AS ok, call_time FROM station_calls WHERE call_type IN ('ok', 'fail', 'busy', 'barring')),
numbered AS (SELECT *, count(*) FILTER (ok) OVER (PARTITION BY sid ORDER BY call_time, call_id) AS run FROM calls),
runs AS (SELECT sid, run, arg_min(call_id, (call_time, call_id)) FILTER (NOT ok) AS first_call_id, min(call_time) FILTER (NOT ok) AS outage_start,
                min(call_time) FILTER (ok) AS connected, count(*) FILTER (NOT ok) AS n_failed, count(DISTINCT call_out) FILTER (NOT ok) AS n_callers
         FROM numbered GROUP BY sid, run),
ended AS (SELECT *, lead(connected) OVER (PARTITION BY sid ORDER BY run) AS outage_end FROM runs)
SELECT sid, first_call_id, outage_start, outage_end, n_failed, n_callers FROM ended WHERE n_failed > 3

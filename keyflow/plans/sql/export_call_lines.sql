-- Calls as comma-delimited lines; nulls written as null.
SELECT call_id, coalesce(sid, 'null') || ',' || coalesce(call_out, 'null') || ',' || coalesce(call_in, 'null')
       || ',' || coalesce(call_type, 'null') || ',' || coalesce(call_time::VARCHAR, 'null') || ','
       || coalesce(duration::VARCHAR, 'null') AS line
FROM station_calls

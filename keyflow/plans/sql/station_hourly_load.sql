-- Calls, call seconds and share of failed calls per station and hour of call time.
SELECT sid, call_time - ((call_time % 3600000) + 3600000) % 3600000 AS hour_start, count(*) AS n_calls,
       sum(greatest(coalesce(duration, 0), 0))::BIGINT AS call_seconds,
       avg(CASE WHEN call_type IN ('fail', 'busy', 'barring') THEN 1 ELSE 0 END) AS failed_share
FROM (SELECT DISTINCT * FROM station_calls) GROUP BY ALL

-- Accounts with more than three login records.
SELECT state, count(*) AS n FROM login_events GROUP BY state HAVING count(*) > 3

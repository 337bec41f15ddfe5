-- Logins per account and channel, with the first and last login time.
SELECT state, name, count(*) AS n, min(received_at) AS first_login, max(received_at) AS last_login
FROM login_events GROUP BY state, name

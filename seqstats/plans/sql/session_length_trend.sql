WITH weblog_lines AS (SELECT * FROM visit_lines),
requests AS (
    SELECT *, lag(event_time) OVER (PARTITION BY host ORDER BY event_time, entry_id) AS before
    FROM ({log_parse_quarantine})),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR event_time > before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY host ORDER BY event_time, entry_id) AS session
    FROM requests),
sessions AS (
    SELECT first(server ORDER BY event_time, entry_id) AS server, min(event_time) AS started_at,
           max(event_time) AS ended_at, count(*) AS requests
    FROM numbered GROUP BY host, session)
SELECT started_at::DATE AS day, server, count(*) AS sessions, avg(requests) AS mean_requests,
       median(date_diff('microsecond', started_at, ended_at) / 1e6) AS median_seconds
FROM sessions GROUP BY ALL

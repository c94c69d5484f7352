WITH requests AS (
    SELECT *, lag(event_time) OVER (PARTITION BY host ORDER BY event_time, entry_id) AS before
    FROM ({log_parse_quarantine})),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR event_time > before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY host ORDER BY event_time, entry_id) AS session
    FROM requests)
SELECT host, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS requests,
       coalesce(sum(bytes), 0)::DECIMAL(38, 0) AS bytes,
       first(path ORDER BY event_time, entry_id) AS entry_path,
       last(path ORDER BY event_time, entry_id) AS exit_path
FROM numbered GROUP BY host, session

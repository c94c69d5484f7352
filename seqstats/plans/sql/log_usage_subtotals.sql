SELECT server, event_time::DATE AS day, status, count(*) AS requests, count(DISTINCT host) AS clients,
       coalesce(sum(bytes), 0)::DECIMAL(38, 0) AS bytes
FROM ({log_parse_quarantine}) GROUP BY CUBE (server, day, status)

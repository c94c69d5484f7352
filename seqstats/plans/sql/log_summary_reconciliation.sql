WITH logged AS (
    SELECT host, event_time::DATE AS day, count(*) AS log_requests, sum(bytes) AS log_bytes
    FROM ({log_parse_quarantine}) WHERE bytes IS NOT NULL GROUP BY ALL),
summed AS (
    SELECT host, window_start::DATE AS day, sum(requests) AS summary_requests,
           sum(bytes_total) AS summary_bytes
    FROM (SELECT DISTINCT * FROM size_summaries) WHERE host IS NOT NULL GROUP BY ALL)
SELECT host, day, log_requests, log_bytes::DECIMAL(38, 0), summary_requests::BIGINT,
       summary_bytes::DECIMAL(38, 0),
       (coalesce(log_bytes, 0) - coalesce(summary_bytes, 0))::DECIMAL(38, 0) AS difference
FROM logged FULL JOIN summed USING (host, day)

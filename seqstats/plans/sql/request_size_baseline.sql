WITH hours AS (
    SELECT host, window_start, window_start + INTERVAL 1 HOUR AS ended_at,
           sum(bytes_total)::DOUBLE / sum(requests)::DOUBLE AS mean_bytes
    FROM (SELECT DISTINCT * FROM size_summaries WHERE host IS NOT NULL)
    GROUP BY host, window_start HAVING sum(requests) > 0)
SELECT r.entry_id, r.host, r.event_time, r.bytes, h.window_start, h.mean_bytes,
       r.bytes / nullif(h.mean_bytes, 0) AS ratio
FROM (SELECT * FROM ({log_parse_quarantine}) WHERE bytes IS NOT NULL) r
ASOF LEFT JOIN hours h ON r.host = h.host AND r.event_time >= h.ended_at

WITH summaries AS (
    SELECT summary_id, any_value(host) AS host, any_value(bytes_total) AS bytes_total,
           any_value(requests) AS requests
    FROM size_summaries GROUP BY summary_id)
SELECT host, sum(bytes_total)::BIGINT AS total, sum(requests)::BIGINT AS n,
       sum(bytes_total)::DOUBLE / sum(requests) AS mean
FROM summaries WHERE host IS NOT NULL
GROUP BY host HAVING sum(requests) > 0

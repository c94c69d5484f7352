WITH means AS (
    SELECT file_name, trunc(time)::INTEGER AS year, quarter, avg(value) AS mean
    FROM ({series_csv_ingest}) WHERE quarter <> 'NaN' GROUP BY ALL)
SELECT m.file_name, m.year, m.quarter, m.mean, p.mean AS previous_mean,
       m.mean / nullif(p.mean, 0) AS ratio
FROM means m LEFT JOIN means p
    ON p.file_name = m.file_name AND p.quarter = m.quarter AND p.year = m.year - 1

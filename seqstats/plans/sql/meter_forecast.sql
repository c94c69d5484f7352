WITH means AS (
    SELECT file_name, year * 4 + substr(quarter, 2)::INTEGER - 1 AS time, mean FROM ({quarterly_change_on_year})),
ends AS (SELECT file_name, max(time) AS last FROM means GROUP BY file_name),
targets AS (SELECT file_name, last, last + step AS target FROM ends, range(-3, 5) AS steps(step)),
earlier AS (
    SELECT file_name, target, mean, pow(0.7, (target - time) / 4) AS weight, (target - time) % 4 = 0 AS same
    FROM targets JOIN means USING (file_name)
    WHERE time <= CASE WHEN target > last THEN last ELSE last - 4 END AND isfinite(mean)),
forecasts AS (
    SELECT file_name, target,
           coalesce(sum(weight * mean) FILTER (same) / sum(weight) FILTER (same), sum(weight * mean) / sum(weight)) AS forecast
    FROM earlier GROUP BY ALL)
SELECT f.file_name, (target // 4)::INTEGER AS year, 'Q' || (target % 4 + 1) AS quarter, forecast, mean AS actual
FROM forecasts f LEFT JOIN means m ON m.file_name = f.file_name AND m.time = f.target

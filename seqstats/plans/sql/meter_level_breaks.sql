WITH means AS (
    SELECT file_name, year, quarter, mean, mean - avg(mean) OVER (PARTITION BY file_name, quarter) AS x
    FROM ({quarterly_change_on_year})),
cuts AS (
    SELECT b.file_name, b.year, b.quarter,
           avg(m.x) FILTER ((m.year, m.quarter) < (b.year, b.quarter)) AS level_before,
           avg(m.x) FILTER ((m.year, m.quarter) >= (b.year, b.quarter)) AS level_after,
           1 - (count(*) FILTER ((m.year, m.quarter) < (b.year, b.quarter))
                  * var_pop(m.x) FILTER ((m.year, m.quarter) < (b.year, b.quarter))
                + count(*) FILTER ((m.year, m.quarter) >= (b.year, b.quarter))
                  * var_pop(m.x) FILTER ((m.year, m.quarter) >= (b.year, b.quarter)))
               / (count(*) * var_pop(m.x)) AS gain
    FROM means b JOIN means m USING (file_name) GROUP BY ALL
    HAVING max(abs(m.x)) > 1e-12 * max(abs(m.mean)) AND level_before IS NOT NULL)
SELECT * FROM cuts
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY round(gain, 9) DESC, year, quarter) = 1

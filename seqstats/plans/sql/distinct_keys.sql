WITH fields AS (
    SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f
    FROM series_lines
    WHERE trim(split_part(line, ',', 1), ' ') <> '""'),
obs AS (
    SELECT line_id, file_name, line_no, f[1] AS row_label,
           try_cast(f[2] AS FLOAT) AS time,
           CASE fmod(try_cast(f[2] AS FLOAT)::DOUBLE, 1.0)
                WHEN 0.0 THEN 'Q1' WHEN 0.25 THEN 'Q2' WHEN 0.5 THEN 'Q3' WHEN 0.75 THEN 'Q4'
                ELSE 'NaN' END AS quarter,
           CAST(f[3] AS DOUBLE) AS value
    FROM fields)
SELECT DISTINCT quarter FROM obs

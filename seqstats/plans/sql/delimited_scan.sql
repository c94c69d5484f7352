WITH f AS (SELECT line_id, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f
           FROM series_lines)
SELECT line_id, f[1] AS f1, f[2] AS f2, f[3] AS f3 FROM f

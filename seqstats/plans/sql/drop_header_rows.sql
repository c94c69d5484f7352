SELECT line_id, line FROM series_lines
WHERE trim(split_part(line, ',', 1), ' ') <> '""'

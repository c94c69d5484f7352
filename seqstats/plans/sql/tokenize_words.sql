WITH toks AS (SELECT line_id, CASE WHEN line = '' THEN ['']
                WHEN len(regexp_extract_all(line, '[A-Za-z0-9_]+')) = 0 THEN []::VARCHAR[]
                WHEN NOT regexp_matches(line, '^[A-Za-z0-9_]')
                    THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_]+'))
                ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END AS w FROM prose_lines)
SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word FROM toks

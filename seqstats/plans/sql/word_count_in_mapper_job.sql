WITH toks AS (SELECT doc_name, unnest(CASE WHEN line = '' THEN ['']
                WHEN len(regexp_extract_all(line, '[A-Za-z0-9_]+')) = 0 THEN []::VARCHAR[]
                WHEN NOT regexp_matches(line, '^[A-Za-z0-9_]')
                    THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_]+'))
                ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END) AS word FROM prose_lines)
SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word

WITH words AS (
    SELECT doc_name, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM prose_lines)
SELECT word, count(DISTINCT doc_name)::BIGINT AS n_docs, count(*)::BIGINT AS n
FROM words GROUP BY word

WITH words AS (
    SELECT doc_name, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM prose_lines),
counts AS (
    SELECT doc_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS files
    FROM words GROUP BY doc_name, word)
SELECT doc_name, word, n, files,
       n * ln((SELECT count(DISTINCT doc_name) FROM prose_lines) / files) AS weight
FROM counts

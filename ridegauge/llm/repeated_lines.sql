WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), bare AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER down AS last_line,
           [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM bare
    WHERE content <> ''
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS removed FROM later
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS rest
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, coalesce(rest, text) AS text
FROM documents LEFT JOIN cleaned USING (doc_id)

WITH pages AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
totals AS (SELECT source, count(*) AS page_num FROM pages GROUP BY source),
uses AS (SELECT source, unnest(list_distinct(lines)) AS line FROM pages),
frequent AS (
    SELECT source, line
    FROM uses JOIN totals USING (source)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY source, line, page_num
    HAVING count(*) >= 5 AND 10 * count(*) > page_num
),
cleaned AS (
    SELECT doc_id, lines,
           [line FOR line IN lines IF NOT list_contains(coalesce(boilerplate, []), line)] AS kept
    FROM pages
    LEFT JOIN (SELECT source, list(line) AS boilerplate FROM frequent GROUP BY source) USING (source)
)
SELECT doc_id,
       CASE WHEN lines IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text,
       coalesce(len(lines), 0) AS n_lines,
       coalesce(len(lines) - len(kept), 0) AS n_dropped_lines
FROM cleaned

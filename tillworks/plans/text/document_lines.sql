SELECT doc_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)

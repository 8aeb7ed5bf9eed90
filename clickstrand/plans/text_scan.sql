-- Every line with its 1-based number within its file in seq order.
SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY seq) AS BIGINT) AS line_no, seq, value FROM text_lines

SELECT path, saved_at, round_no, CAST(row_no - label_row AS INT) AS audience,
       CAST(column_no AS INT) AS column_no, label, cells[column_no] AS cell
FROM (
    SELECT path, saved_at, round_no, label_row,
           unnest(cells) AS label, generate_subscripts(cells, 1) AS column_no
    FROM offer_versions JOIN label_rows ON row_no = label_row
)
JOIN offer_versions USING (path, saved_at)
WHERE row_no - label_row BETWEEN 1 AND 5 AND label IS NOT NULL

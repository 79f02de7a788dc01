SELECT path, saved_at, round_no, CAST(row_no - label_row AS INT) AS audience, cells[1] AS caption
FROM offer_versions JOIN label_rows ON row_no - label_row BETWEEN 1 AND 5

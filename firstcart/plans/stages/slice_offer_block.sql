SELECT path, saved_at, round_no, row_no, cells
FROM offer_versions JOIN label_rows ON row_no - label_row BETWEEN 1 AND 5

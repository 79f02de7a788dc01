WITH valid_saves AS (
    SELECT path, saved_at
    FROM saved_labels SEMI JOIN round_steps USING (round_no, step)
    WHERE label_count = 1
    GROUP BY path, saved_at
    HAVING count(*) = (SELECT count(*) FROM round_steps)
)
SELECT path, saved_at, round_no, audience, step, offer
FROM (SELECT path, max(saved_at) AS saved_at FROM valid_saves GROUP BY path)
JOIN saved_offers USING (path, saved_at)
SEMI JOIN round_steps USING (round_no, step)

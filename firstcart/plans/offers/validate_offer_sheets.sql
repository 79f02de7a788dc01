SELECT path, saved_at, round_no,
       CASE WHEN label_count IS NULL THEN 'missing_step' ELSE 'repeated_step' END AS issue,
       step AS subject
FROM saves JOIN round_steps ON true LEFT JOIN saved_labels USING (path, saved_at, round_no, step)
WHERE label_count IS DISTINCT FROM 1
UNION
SELECT path, saved_at, round_no, 'unreachable_offer', step
FROM saved_offers ANTI JOIN round_steps USING (round_no, step)
WHERE offer IS NOT NULL
UNION
SELECT path, saved_at, round_no, 'empty_audience', audience
FROM saves JOIN label_rows ON true JOIN audiences ON true
ANTI JOIN (
    SELECT * FROM saved_offers SEMI JOIN round_steps USING (round_no, step) WHERE offer IS NOT NULL
) USING (path, saved_at, round_no, audience)

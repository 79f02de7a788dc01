WITH numbered AS (
    SELECT *, row_number() OVER by_time AS save_no, lead(saved_at) OVER by_time AS next_saved_at
    FROM saves
    WINDOW by_time AS (PARTITION BY path ORDER BY saved_at)
),
stretches AS (
    SELECT *, save_no - row_number() OVER (
        PARTITION BY path, round_no, audience, step, offer ORDER BY saved_at
    ) AS stretch
    FROM saved_offers JOIN numbered USING (path, saved_at)
    WHERE offer IS NOT NULL
)
SELECT path, round_no, audience, step, min(saved_at) AS valid_from,
       CASE WHEN count(next_saved_at) = count(*) THEN max(next_saved_at) END AS valid_to, offer
FROM stretches
GROUP BY path, round_no, audience, step, offer, stretch

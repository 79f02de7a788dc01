WITH pairs AS (
    SELECT a.audience AS audience_a, b.audience AS audience_b,
           nullif(a.customers, 0) AS n_a, nullif(b.customers, 0) AS n_b,
           a.converted / n_a AS rate_a, b.converted / n_b AS rate_b,
           (a.converted + b.converted) / (n_a + n_b) AS pooled
    FROM conversion_counts a JOIN conversion_counts b USING (horizon_days)
    WHERE horizon_days = 60 AND a.audience < b.audience
)
SELECT audience_a, audience_b, rate_a, rate_b, rate_b - rate_a AS difference,
       difference / nullif(sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b)), 0) AS z_score,
       coalesce(abs(z_score) > 2.807, false) AS significant
FROM pairs

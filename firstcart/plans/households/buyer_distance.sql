WITH RECURSIVE sizes AS (
    SELECT push_id, count(*) OVER (PARTITION BY cluster_id) AS members FROM households
),
walks(push_id, hops, nearest_buyer) AS (
    SELECT push_id, 0, push_id FROM buyers
    UNION
    SELECT neighbor, hops + 1, nearest_buyer
    FROM walks JOIN neighbors USING (push_id) JOIN sizes USING (push_id)
    WHERE hops < members
)
SELECT push_id, hops, nearest_buyer
FROM walks SEMI JOIN enrolled USING (push_id) ANTI JOIN buyers USING (push_id)
QUALIFY row_number() OVER (PARTITION BY push_id ORDER BY hops, nearest_buyer) = 1

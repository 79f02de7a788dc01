SELECT push_id, cluster_id, cluster_ids, cluster_cards, cluster_audiences
FROM households
JOIN (
    SELECT cluster_id, count(DISTINCT push_id) AS cluster_ids,
           count(DISTINCT card_number) AS cluster_cards,
           CAST(count(DISTINCT (push_id % 5 + 5) % 5) AS INT) AS cluster_audiences
    FROM households LEFT JOIN holdings USING (push_id)
    GROUP BY cluster_id
) USING (cluster_id)

SELECT
    incident_id,
    primary_type,
    count(*) AS predecessor_count,
    last(predecessor_id ORDER BY predecessor_at, predecessor_id) AS latest_predecessor_id
FROM near_repeat_pairs
GROUP BY ALL

WITH RECURSIVE links AS MATERIALIZED (
    SELECT incident_id, predecessor_id AS other FROM near_repeat_pairs
    UNION ALL
    SELECT predecessor_id, incident_id FROM near_repeat_pairs
), reached AS (
    SELECT incident_id AS origin, incident_id
    FROM links
    GROUP BY incident_id
    HAVING incident_id < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (incident_id) WHERE other > origin
)
SELECT
    series_id,
    primary_type,
    count(*) AS incident_count,
    min(occurred_at) AS started_at,
    max(occurred_at) AS ended_at
FROM (SELECT incident_id, min(origin) AS series_id FROM reached GROUP BY incident_id)
JOIN current_incidents USING (incident_id)
GROUP BY ALL

-- The conversations that no other one continues, for DuckDB. Turn numbers must not tie.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), chats AS (
    SELECT conv_id, list([role, text] ORDER BY turn NULLS LAST) AS said FROM turns GROUP BY conv_id
), different AS (
    SELECT min(conv_id) AS conv_id, said, count(*) AS copies FROM chats GROUP BY said
)
SELECT conv_id, len(said) AS n_turns, copies
FROM different AS chat
WHERE NOT EXISTS (
    SELECT 1 FROM different AS longer
    WHERE len(longer.said) > len(chat.said) AND longer.said[1:len(chat.said)] = chat.said
)

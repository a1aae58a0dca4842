SELECT
    row_number() OVER (ORDER BY count(*) DESC, block) AS position,
    block,
    count(*) AS estimated_count,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM incidents
WHERE block <> ''
GROUP BY block
QUALIFY position <= 100

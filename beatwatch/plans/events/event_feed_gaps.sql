WITH heard AS (
    SELECT message_id, arrived_at, event ->> 'district' AS district
    FROM (
        SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) event
        FROM feed_messages
    )
    WHERE (event ->> 'case_number') <> '' AND district <> ''
), hours AS (
    SELECT district, date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages
    FROM heard
    GROUP BY ALL
), usual AS (
    SELECT hour(hour_start) AS hour_of_day, median(messages) AS per_hour
    FROM (SELECT hour_start, sum(messages)::DOUBLE AS messages FROM hours GROUP BY ALL)
    GROUP BY ALL
), shares AS (
    SELECT district,
        median(messages / per_hour) * count(*)
            / (epoch(max(hour_start) - min(hour_start)) / 3600 + 1) AS share
    FROM hours JOIN usual ON hour(hour_start) = hour_of_day
    GROUP BY district
), silences AS (
    SELECT district, arrived_at AS silent_from, lead(arrived_at) OVER feed IS NULL AS is_open,
        coalesce(lead(arrived_at) OVER feed, (SELECT max(arrived_at) FROM feed_messages))
            AS silent_until
    FROM heard
    WINDOW feed AS (PARTITION BY district ORDER BY arrived_at, message_id)
    QUALIFY silent_until > silent_from + INTERVAL 5 MINUTES
), silent_hours AS (
    SELECT *, unnest(range(date_trunc('hour', silent_from), silent_until, INTERVAL 1 HOUR)) AS start
    FROM silences
)
SELECT district, silent_from, silent_until,
    sum(share * per_hour / 3600 * epoch(
        least(start + INTERVAL 1 HOUR, silent_until) - greatest(start, silent_from)
    )) AS expected_count,
    is_open
FROM silent_hours JOIN shares USING (district) JOIN usual ON hour(start) = hour_of_day
GROUP BY ALL
HAVING expected_count >= 20

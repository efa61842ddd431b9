WITH responses AS (
    SELECT 'shows' AS feed, response_id, body, '$.shows.items' AS items FROM show_responses
    UNION ALL
    SELECT 'episodes', response_id, body, '$.items' FROM episode_responses
),
-- DuckDB also accepts NaN, Infinity and trailing commas, none of which is JSON.
bodies AS (
    SELECT * REPLACE (
        CASE WHEN NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
            THEN try_cast(body AS JSON)
        END AS body
    )
    FROM responses
)
SELECT
    feed,
    response_id,
    CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_exists(body, '$.error') THEN 'error'
        WHEN coalesce(json_array_length(body, items), 0) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN json_array_length(body, items) ELSE 0 END::INTEGER AS n_items,
    CASE
        WHEN status = 'empty' THEN 'No shows found'
        WHEN status = 'error' AND json_type(body, '$.error.message') = 'VARCHAR' THEN body ->> '$.error.message'
    END AS message
FROM bodies

WITH calls AS (
    SELECT date_trunc('hour', run_at) AS hour_start, status IN ('malformed', 'error') AS failed, message
    FROM (${response_status})
    JOIN (
        SELECT 'shows' AS feed, response_id, run_at FROM show_responses
        UNION ALL
        SELECT 'episodes', response_id, run_at FROM episode_responses
    ) USING (feed, response_id)
),
bad_hours AS (
    SELECT hour_start, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS stretch
    FROM calls
    GROUP BY hour_start
    HAVING 2 * count(*) FILTER (failed) > count(*)
),
in_outage AS (
    SELECT *, count(*) OVER (PARTITION BY stretch, failed, message) AS times
    FROM calls JOIN bad_hours USING (hour_start)
)
SELECT
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(*) AS n_responses,
    count(*) FILTER (failed) AS n_failures,
    first(message ORDER BY times DESC, message) FILTER (failed AND message IS NOT NULL) AS top_message
FROM in_outage
GROUP BY stretch

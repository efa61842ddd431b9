WITH runs AS (
    SELECT feed, target, run_at, min(status) FILTER (status <> 'ok') AS cause
    FROM (${response_status})
    JOIN (
        SELECT 'shows' AS feed, response_id, search_term AS target, run_at FROM show_responses
        UNION ALL
        SELECT 'episodes', response_id, show_id, run_at FROM episode_responses
    ) USING (feed, response_id)
    GROUP BY ALL
)
SELECT
    failed.feed,
    failed.cause,
    count(*) AS failed_runs,
    count(retry.run_at) AS retried,
    count(retry.run_at) FILTER (retry.cause IS NULL) AS recovered
FROM runs AS failed
LEFT JOIN runs AS retry
    ON retry.feed = failed.feed AND retry.target = failed.target AND retry.run_at = failed.run_at + INTERVAL 15 MINUTE
WHERE failed.cause IS NOT NULL
GROUP BY failed.feed, failed.cause

SELECT
    feed,
    date_trunc('hour', run_at) AS hour_start,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status = 'error') AS n_error,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    sum(n_items)::BIGINT AS n_items
FROM (${response_status})
JOIN (
    SELECT 'shows' AS feed, response_id, run_at FROM show_responses
    UNION ALL
    SELECT 'episodes', response_id, run_at FROM episode_responses
) USING (feed, response_id)
GROUP BY ALL

WITH shows AS (
    SELECT DISTINCT ON (id) id AS show_id, name, total_episodes FROM show_rows ORDER BY id, loaded_at DESC
),
episodes AS (SELECT DISTINCT ON (id) * EXCLUDE (name) FROM episode_rows ORDER BY id, loaded_at DESC)
SELECT
    show_id,
    name,
    total_episodes,
    count(id) AS n_episodes,
    total_episodes - count(id) AS not_held,
    count(*) FILTER (regexp_matches(lower(description), 'di[áa]rio')) AS n_mentions,
    sum(duration_ms)::BIGINT AS duration_ms,
    min(release_date) AS first_release,
    max(release_date) AS last_release
FROM shows FULL JOIN episodes USING (show_id)
GROUP BY show_id, name, total_episodes

WITH loads AS (
    SELECT
        *,
        (name, description, total_episodes) IS DISTINCT FROM lag((name, description, total_episodes)) OVER in_turn
            OR row_number() OVER in_turn = 1 AS is_change
    FROM (SELECT DISTINCT * FROM show_rows)
    WINDOW in_turn AS (PARTITION BY id ORDER BY loaded_at)
),
numbered AS (
    SELECT *, sum(is_change::INTEGER) OVER (PARTITION BY id ORDER BY loaded_at)::INTEGER AS version_no FROM loads
)
SELECT
    id,
    version_no,
    name,
    description,
    total_episodes,
    min(loaded_at) AS valid_from,
    lead(min(loaded_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS n_loads
FROM numbered
GROUP BY id, version_no, name, description, total_episodes

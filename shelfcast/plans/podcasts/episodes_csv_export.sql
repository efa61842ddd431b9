SELECT
    nullif(id, '') AS id,
    nullif(name, '') AS name,
    nullif(description, '') AS description,
    release_date,
    duration_ms,
    nullif(language, '') AS language,
    explicit,
    nullif(type, '') AS type
FROM episode_rows

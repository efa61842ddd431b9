WITH episodes AS (SELECT DISTINCT ON (id) * FROM episode_rows ORDER BY id, loaded_at DESC)
SELECT DISTINCT marca, id, show_id, release_date
FROM episodes JOIN brand_keywords ON contains(lower(description), lower(spelling))
WHERE marca IS NOT NULL AND spelling <> ''

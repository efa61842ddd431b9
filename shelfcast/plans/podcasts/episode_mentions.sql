SELECT *
FROM episode_rows
WHERE contains(lower(description), 'diário') OR contains(lower(description), 'diario')

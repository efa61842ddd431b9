SELECT *
FROM episode_rows
WHERE contains(description, 'Diário')

SELECT *
FROM episode_rows
WHERE regexp_matches(description, 'di[áa]rio', 'i')

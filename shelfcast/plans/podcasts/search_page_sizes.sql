SELECT response_id, search_term, n_items, least(n_items, 50) AS n_kept
FROM show_responses JOIN (${usable_responses}) USING (response_id)
WHERE feed = 'shows'

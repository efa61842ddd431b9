SELECT feed, response_id, n_items
FROM (${response_status})
WHERE status = 'ok'

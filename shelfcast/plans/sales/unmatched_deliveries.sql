WITH puts AS (SELECT * FROM folder_events WHERE kind = 'put' AND delivery_id IS NOT NULL)
SELECT delivery_id, 'no_rows' AS problem, min(event_at) AS first_seen_at
FROM puts ANTI JOIN sheet_rows USING (delivery_id)
GROUP BY delivery_id
UNION ALL
SELECT delivery_id, 'no_notice', min(received_at)
FROM sheet_rows ANTI JOIN puts USING (delivery_id)
GROUP BY delivery_id

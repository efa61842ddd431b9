WITH states AS (
    SELECT *
    FROM (
        SELECT 'removed' AS change_kind, * FROM folder_events WHERE event_at < TIMESTAMP '2023-01-01'
        UNION ALL
        SELECT 'added', * FROM folder_events
    )
    QUALIFY row_number() OVER (PARTITION BY change_kind, path ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT sales.*, min(states.change_kind) AS change_kind
FROM sheet_rows
NATURAL JOIN (${merged_sales}) AS sales
JOIN states USING (delivery_id)
WHERE kind = 'put'
GROUP BY ALL
HAVING count(DISTINCT states.change_kind) = 1

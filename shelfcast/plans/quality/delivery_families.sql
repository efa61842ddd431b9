WITH RECURSIVE pairs AS MATERIALIZED (${overlapping_deliveries}),
links AS (
    SELECT unnest([delivery_a, delivery_b]) AS delivery_id, unnest([delivery_b, delivery_a]) AS linked FROM pairs
),
reached(delivery_id, origin) AS (
    SELECT delivery_id, delivery_id FROM sheet_rows NATURAL JOIN (${merged_sales})
    UNION
    SELECT linked, origin FROM reached JOIN links USING (delivery_id) WHERE origin < linked
),
members AS (SELECT delivery_id, min(origin) AS family_id FROM reached GROUP BY delivery_id),
arrivals AS (SELECT delivery_id, min(received_at) AS received_at FROM sheet_rows GROUP BY delivery_id)
SELECT
    delivery_id,
    family_id,
    count(*) OVER (PARTITION BY family_id) AS family_size,
    first_value(delivery_id) OVER (PARTITION BY family_id ORDER BY received_at DESC, delivery_id DESC) AS newest_id
FROM members JOIN arrivals USING (delivery_id)

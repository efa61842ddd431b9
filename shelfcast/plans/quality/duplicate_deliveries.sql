WITH held AS (SELECT DISTINCT delivery_id, sale FROM sheet_rows NATURAL JOIN (${merged_sales}) AS sale),
contents AS (
    SELECT delivery_id, list(sale ORDER BY sale) AS content, sum(sale.qtd_venda)::BIGINT AS vendas
    FROM held
    GROUP BY delivery_id
),
arrivals AS (SELECT delivery_id, min(received_at) AS received_at FROM sheet_rows GROUP BY delivery_id)
SELECT
    delivery_id,
    first_value(delivery_id) OVER (PARTITION BY content ORDER BY received_at, delivery_id) AS original_id,
    len(content) AS n_sales,
    vendas
FROM contents JOIN arrivals USING (delivery_id)
QUALIFY original_id <> delivery_id

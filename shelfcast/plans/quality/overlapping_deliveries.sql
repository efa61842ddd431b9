WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_id) AS size
    FROM (SELECT DISTINCT delivery_id, sales.* FROM sheet_rows NATURAL JOIN (${merged_sales}) AS sales)
)
SELECT
    a.delivery_id AS delivery_a,
    b.delivery_id AS delivery_b,
    a.size AS n_a,
    b.size AS n_b,
    count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM held AS a JOIN held AS b USING (id_marca, marca, id_linha, linha, data_venda, qtd_venda)
WHERE a.delivery_id < b.delivery_id
GROUP BY a.delivery_id, b.delivery_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))

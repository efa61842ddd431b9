WITH sales AS (${merged_sales}),
labelled AS (
    SELECT 'marca' AS dimension, id_marca AS id, marca AS name, data_venda, qtd_venda FROM sales
    UNION ALL
    SELECT 'linha', id_linha, linha, data_venda, qtd_venda FROM sales
)
SELECT
    dimension,
    id,
    name,
    count(*) OVER (PARTITION BY dimension, id) AS names_for_id,
    count(*) OVER (PARTITION BY dimension, name) AS ids_for_name,
    min(data_venda) AS first_sale,
    max(data_venda) AS last_sale,
    sum(qtd_venda)::BIGINT AS vendas
FROM labelled
GROUP BY dimension, id, name
QUALIFY names_for_id > 1 OR ids_for_name > 1

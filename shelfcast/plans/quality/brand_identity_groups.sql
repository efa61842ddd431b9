WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT id_marca, marca, max(data_venda) AS last_sale, sum(qtd_venda) AS vendas
    FROM (${merged_sales})
    GROUP BY ALL
),
links AS (SELECT DISTINCT a.id_marca, b.id_marca AS linked FROM pairs AS a JOIN pairs AS b USING (marca)),
reached(id_marca, origin) AS (
    SELECT id_marca, id_marca FROM pairs
    UNION
    SELECT linked, origin FROM reached JOIN links USING (id_marca) WHERE origin < linked
)
SELECT
    id_marca,
    marca,
    group_id,
    first_value(marca) OVER (PARTITION BY group_id ORDER BY last_sale DESC, marca) AS current_name,
    count(*) OVER (PARTITION BY group_id) AS group_pairs,
    sum(vendas) OVER (PARTITION BY group_id)::BIGINT AS group_vendas
FROM pairs JOIN (SELECT id_marca, min(origin) AS group_id FROM reached GROUP BY id_marca) USING (id_marca)

WITH brands AS (
    SELECT linha, ano, mes, marca, sum(qtd_venda)::BIGINT AS vendas FROM (${dated_sales}) GROUP BY ALL
)
SELECT
    linha,
    ano,
    mes,
    row_number() OVER (PARTITION BY linha, ano, mes ORDER BY vendas DESC, marca)::INTEGER AS place,
    marca,
    vendas,
    sum(vendas) OVER (PARTITION BY linha, ano, mes)::BIGINT AS line_vendas,
    CASE WHEN line_vendas > 0 THEN vendas / line_vendas END AS share
FROM brands
QUALIFY place <= 3

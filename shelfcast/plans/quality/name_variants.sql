WITH sales AS (${merged_sales}),
labelled AS (
    SELECT 'marca' AS dimension, marca AS name, qtd_venda FROM sales
    UNION ALL
    SELECT 'linha', linha, qtd_venda FROM sales
)
SELECT
    dimension,
    name,
    first_value(name) OVER (spellings ORDER BY count(*) DESC, name) AS usual_name,
    count(*) OVER spellings AS n_spellings,
    sum(qtd_venda)::BIGINT AS vendas,
    sum(sum(qtd_venda)) OVER spellings::BIGINT AS all_vendas
FROM labelled
GROUP BY dimension, name
WINDOW spellings AS (PARTITION BY dimension, lower(strip_accents(trim(name, ' '))))
QUALIFY n_spellings > 1

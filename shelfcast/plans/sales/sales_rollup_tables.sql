WITH sales AS (${dated_sales}),
labelled AS (
    SELECT 'month' AS report, ano, mes, qtd_venda FROM sales
    UNION ALL BY NAME SELECT 'brand_line' AS report, marca, linha, qtd_venda FROM sales
    UNION ALL BY NAME SELECT 'brand_month' AS report, marca, ano, mes, qtd_venda FROM sales
    UNION ALL BY NAME SELECT 'line_month' AS report, linha, ano, mes, qtd_venda FROM sales
    UNION ALL BY NAME SELECT 'total' AS report, qtd_venda FROM sales
)
SELECT report, marca, linha, ano, mes, sum(qtd_venda)::BIGINT AS vendas, count(*) AS n_sales
FROM labelled
GROUP BY ALL

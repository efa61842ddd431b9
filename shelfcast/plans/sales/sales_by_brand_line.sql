SELECT marca, linha, sum(qtd_venda)::BIGINT AS vendas
FROM (${merged_sales})
GROUP BY ALL
ORDER BY marca, linha

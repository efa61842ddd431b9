SELECT marca, mes, ano, sum(qtd_venda)::BIGINT AS vendas, count(*) AS n_sales
FROM (${dated_sales})
GROUP BY ALL

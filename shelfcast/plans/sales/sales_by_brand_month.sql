SELECT marca, mes, ano, sum(qtd_venda)::BIGINT AS vendas
FROM (${dated_sales})
GROUP BY ALL
ORDER BY marca, ano, mes

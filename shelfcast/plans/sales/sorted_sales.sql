SELECT *
FROM (${merged_sales})
ORDER BY marca, linha, data_venda, id_marca, id_linha, qtd_venda

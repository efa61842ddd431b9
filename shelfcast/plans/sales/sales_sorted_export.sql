SELECT row_number() OVER (ORDER BY marca, linha, data_venda, id_marca, id_linha, qtd_venda) AS place, *
FROM (${merged_sales})

SELECT *, year(data_venda) AS ano, month(data_venda) AS mes
FROM (${merged_sales})

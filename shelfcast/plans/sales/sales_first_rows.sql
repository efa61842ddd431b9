SELECT
    row_number() OVER (ORDER BY id_marca, marca, id_linha, linha, data_venda, qtd_venda)::INTEGER AS place,
    *,
    count(*) OVER () AS n_rows
FROM (${merged_sales})
QUALIFY place <= 5

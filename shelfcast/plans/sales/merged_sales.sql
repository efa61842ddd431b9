SELECT DISTINCT *
FROM (SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda FROM sheet_rows)
WHERE COLUMNS(*) IS NOT NULL

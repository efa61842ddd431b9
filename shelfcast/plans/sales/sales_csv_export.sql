SELECT * REPLACE (nullif(marca, '') AS marca, nullif(linha, '') AS linha)
FROM (${merged_sales})

SELECT count(*) AS n_rows
FROM (${merged_sales})

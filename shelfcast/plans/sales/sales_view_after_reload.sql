WITH loaded AS (
    SELECT DISTINCT CASE WHEN received_at < TIMESTAMP '2022-01-01' THEN 1 ELSE 2 END AS load_no, sales.*
    FROM sheet_rows NATURAL JOIN (${dated_sales}) AS sales
)
SELECT load_no, mes, ano, sum(qtd_venda)::BIGINT AS vendas
FROM loaded
GROUP BY ALL

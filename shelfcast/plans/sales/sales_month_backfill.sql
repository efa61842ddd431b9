WITH arrivals AS (
    SELECT sales.*, min(received_at) < TIMESTAMP '2023-01-01' AS early
    FROM sheet_rows NATURAL JOIN (${dated_sales}) AS sales
    GROUP BY ALL
)
SELECT
    ano,
    mes,
    count(*) FILTER (early) AS rows_before,
    coalesce(sum(qtd_venda) FILTER (early), 0)::BIGINT AS vendas_before,
    count(*) AS rows_after,
    sum(qtd_venda)::BIGINT AS vendas_after,
    NOT bool_and(early) AS rewritten
FROM arrivals
GROUP BY ano, mes

WITH arrivals AS (
    SELECT ano, mes, qtd_venda, date_diff('month', data_venda, first_received_at::DATE)::INTEGER AS months_late
    FROM (${sales_distinct_lineage}) NATURAL JOIN (${dated_sales})
)
SELECT
    ano,
    mes,
    months_late,
    count(*) AS n_sales,
    sum(qtd_venda)::BIGINT AS vendas,
    sum(sum(qtd_venda)) OVER (PARTITION BY ano, mes ORDER BY months_late)::BIGINT AS vendas_so_far
FROM arrivals
GROUP BY ano, mes, months_late

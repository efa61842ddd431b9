WITH standing AS (
    SELECT sales.*, bool_or(delivery_id = newest_id) AS stands
    FROM sheet_rows NATURAL JOIN (${dated_sales}) AS sales JOIN (${delivery_families}) USING (delivery_id)
    GROUP BY ALL
)
SELECT
    ano,
    mes,
    sum(qtd_venda)::BIGINT AS vendas,
    count(*) FILTER (NOT stands) AS superseded_sales,
    coalesce(sum(qtd_venda) FILTER (stands), 0)::BIGINT AS corrected_vendas
FROM standing
GROUP BY ano, mes

WITH states AS (SELECT DISTINCT ON (path) * FROM folder_events ORDER BY path, event_at DESC, event_id DESC),
live AS (
    SELECT DISTINCT sales.*
    FROM sheet_rows NATURAL JOIN (${dated_sales}) AS sales
    WHERE delivery_id IN (SELECT delivery_id FROM states WHERE kind = 'put')
)
SELECT linha, mes, ano, sum(qtd_venda)::BIGINT AS vendas
FROM live
GROUP BY ALL

SELECT
    id_marca, marca, id_linha, linha, data_venda, qtd_venda,
    count(*) AS copies,
    count(DISTINCT delivery_id) AS deliveries,
    min(received_at) AS first_received_at,
    first(delivery_id ORDER BY received_at, delivery_id) AS first_delivery_id
FROM sheet_rows
GROUP BY ALL

SELECT
    ano,
    mes,
    sum(copies)::BIGINT AS raw_rows,
    sum(copies * qtd_venda)::BIGINT AS raw_units,
    count(*) AS kept_rows,
    sum(qtd_venda)::BIGINT AS kept_units,
    (sum(copies) - sum(deliveries))::BIGINT AS repeats_within,
    (sum(deliveries) - count(*))::BIGINT AS repeats_across
FROM (${sales_distinct_lineage}) NATURAL JOIN (${dated_sales})
GROUP BY ano, mes

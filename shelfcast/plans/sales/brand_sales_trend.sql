WITH months AS (SELECT *, ano * 12 + mes AS month_no FROM (${sales_by_brand_month})),
spans AS (
    SELECT
        now.marca,
        now.ano,
        now.mes,
        now.vendas,
        (sum(past.vendas) FILTER (past.ano = now.ano))::BIGINT AS year_to_date,
        (sum(past.vendas) FILTER (past.month_no > now.month_no - 12))::BIGINT AS trailing_12,
        (sum(past.vendas) FILTER (past.month_no = now.month_no - 12))::BIGINT AS prior_year
    FROM months AS now
    JOIN months AS past ON past.marca = now.marca AND past.month_no BETWEEN now.month_no - 12 AND now.month_no
    GROUP BY ALL
)
SELECT *, CASE WHEN prior_year > 0 THEN (vendas - prior_year) / prior_year END AS growth
FROM spans

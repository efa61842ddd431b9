WITH present AS (SELECT DISTINCT marca, date_trunc('month', data_venda)::DATE AS sold FROM (${merged_sales})),
gaps AS (
    SELECT
        marca,
        (sold + INTERVAL 1 MONTH)::DATE AS first_month,
        (lead(sold) OVER (PARTITION BY marca ORDER BY sold) - INTERVAL 1 MONTH)::DATE AS last_month
    FROM present
)
SELECT
    *,
    (date_diff('month', first_month, last_month) + 1)::INTEGER AS n_months,
    len([
        y FOR y IN generate_series(year(first_month), year(last_month))
        IF make_date(y, 1, 1) >= first_month AND make_date(y, 12, 1) <= last_month
    ])::INTEGER AS whole_years
FROM gaps
WHERE last_month >= first_month

SELECT marca, linha, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM sheet_rows
WHERE marca IS NOT NULL AND linha IS NOT NULL
GROUP BY marca, linha
QUALIFY 200 * approx_rows >= total_rows

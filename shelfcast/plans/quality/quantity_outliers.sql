WITH sales AS (${merged_sales}),
quartiles AS (
    SELECT linha, ascending[(len(ascending) + 3) // 4] AS q1, ascending[(3 * len(ascending) + 3) // 4] AS q3
    FROM (SELECT linha, list(qtd_venda ORDER BY qtd_venda) AS ascending FROM sales GROUP BY linha)
)
SELECT *
FROM sales JOIN quartiles USING (linha)
WHERE qtd_venda NOT BETWEEN q1 - 3 * (q3::HUGEINT - q1) AND q3 + 3 * (q3::HUGEINT - q1)

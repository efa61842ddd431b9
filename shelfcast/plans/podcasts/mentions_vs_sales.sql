WITH sold AS (
    SELECT * FROM (${sales_by_brand_month}) WHERE marca IN (SELECT marca FROM brand_keywords WHERE spelling <> '')
),
mentioned AS (
    SELECT
        marca,
        year(release_date) AS ano,
        month(release_date) AS mes,
        count(*) AS n_episodes,
        count(DISTINCT show_id) AS n_shows
    FROM (${brand_mentions})
    WHERE release_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    marca,
    ano,
    mes,
    coalesce(vendas, 0) AS vendas,
    coalesce(n_episodes, 0) AS n_episodes,
    coalesce(n_shows, 0) AS n_shows
FROM sold FULL JOIN mentioned USING (marca, ano, mes)

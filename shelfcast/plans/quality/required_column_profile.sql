WITH required AS (
    SELECT 'sheet_rows' AS table_name,
        unnest(['id_marca', 'marca', 'id_linha', 'linha', 'data_venda', 'qtd_venda']) AS column_name
    UNION ALL
    SELECT 'show_rows', unnest(['id', 'name', 'description', 'total_episodes'])
    UNION ALL
    SELECT 'episode_rows',
        unnest(['id', 'name', 'description', 'release_date', 'duration_ms', 'language', 'explicit', 'type'])
),
cells AS (
    SELECT 'sheet_rows' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sheet_rows) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'show_rows', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM show_rows) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'episode_rows', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM episode_rows) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT *, column_name IN ('marca', 'linha', 'id', 'name', 'description', 'language', 'type') AS is_text
    FROM required LEFT JOIN (SELECT *, true AS present FROM cells) USING (table_name, column_name)
)
SELECT
    table_name,
    column_name,
    count(present) AS n_rows,
    count(present) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS n_empty,
    CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length,
    count(present) = count(cell) AS passes
FROM typed
GROUP BY table_name, column_name, is_text

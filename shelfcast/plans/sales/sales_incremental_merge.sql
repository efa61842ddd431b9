SELECT
    sales.*,
    min(CASE WHEN year(received_at) < 2022 THEN 1 WHEN year(received_at) = 2022 THEN 2 ELSE 3 END) AS batch_no
FROM sheet_rows NATURAL JOIN (${merged_sales}) AS sales
GROUP BY ALL

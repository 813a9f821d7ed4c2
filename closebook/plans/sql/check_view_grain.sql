SELECT division, product_line, month, count(DISTINCT [region, therapeutic_class]) AS view_rows,
    count(DISTINCT [region]) AS regions, count(DISTINCT [therapeutic_class]) AS classes
FROM product_lines
GROUP BY ALL
HAVING view_rows > 1

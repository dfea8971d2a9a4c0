-- The unordered categories of the new houses in `sales`, placed among those of the labelled ones.
WITH nominal AS (
    SELECT * FROM (${filled_text})
    WHERE column_name IN (
        'land_contour', 'neighborhood', 'condition1', 'house_style', 'mas_vnr_type', 'kitchen_qual',
        'functional', 'sale_type', 'ms_zoning', 'bsmt_exposure', 'garage_type', 'garage_finish', 'fence',
        'sale_condition')
), learned AS (
    SELECT column_name, list_sort(list(DISTINCT value)) AS categories FROM nominal WHERE NOT is_new GROUP BY ALL
)
SELECT id, column_name, value, len(categories)::INT AS width, (list_position(categories, value) - 1)::INT AS slot
FROM nominal JOIN learned USING (column_name)
WHERE is_new
UNION ALL
SELECT id, 'ms_sub_class', ms_sub_class::TEXT, 16, (list_position(${dwelling_codes}, ms_sub_class) - 1)::INT
FROM sales
WHERE is_new

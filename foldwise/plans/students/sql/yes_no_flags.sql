WITH cells AS (${answer_cells}),
detected AS (
    SELECT column_name, (count_if(text = 'yes') > count_if(text = 'no'))::INT AS usual
    FROM cells WHERE text IS NOT NULL
    GROUP BY column_name
    HAVING list_sort(list(DISTINCT text)) = ['no', 'yes']
)
SELECT id, column_name, (text = 'yes')::INT AS flag, coalesce(flag, usual) AS filled_flag
FROM cells JOIN detected USING (column_name)

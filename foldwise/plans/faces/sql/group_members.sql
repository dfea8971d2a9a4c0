SELECT id, label, count(*) OVER (PARTITION BY label) AS group_size,
       (row_number() OVER by_id - 1) // 5 AS grid_row, ((row_number() OVER by_id - 1) % 5)::INT AS grid_col
FROM (${valid_faces})
WINDOW by_id AS (PARTITION BY label ORDER BY id)

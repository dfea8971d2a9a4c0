WITH records AS (SELECT * FROM passengers)
SELECT * FROM (${parsed_records})

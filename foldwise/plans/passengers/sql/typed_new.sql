WITH records AS (SELECT *, '0' AS survived FROM passengers_new)
SELECT * EXCLUDE (survived) FROM (${parsed_records})

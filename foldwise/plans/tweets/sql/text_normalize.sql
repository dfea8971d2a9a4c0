WITH cleaned AS (
    SELECT DISTINCT id,
           lower(text)
           .regexp_replace('[\t-\r\x1c-\x1f\x{85}\p{Z}]', ' ', 'g')
           .regexp_replace('<[^<>]+>', ' ', 'g')
           .regexp_replace('https?://[^ ]*', 'httpaddr', 'g')
           .regexp_replace('[^ ]+@[^ ]+', 'emailaddr', 'g')
           .regexp_replace('\p{Nd}+', 'number', 'g')
           .regexp_replace('\$+', 'dollar', 'g')
           .regexp_replace('[^a-z ]', '', 'g')
           .regexp_extract_all('[a-z]+') AS words
    FROM tweets
)
SELECT id, coalesce(array_to_string(words, ' '), '') AS clean_text, len(words)::INT AS n_tokens FROM cleaned

-- id_numbers: the base-36 value of each well-formed id in ids.
id_numbers AS (
    SELECT
        id,
        list_reduce(
            [strpos('123456789abcdefghijklmnopqrstuvwxyz', c) FOR c IN string_split(id, '')],
            lambda total, digit: total * 36 + digit
        ) AS id_number
    FROM (SELECT DISTINCT regexp_extract(id, '^[0-9a-z]{1,12}$') AS id FROM ids)
    WHERE id != ''
)

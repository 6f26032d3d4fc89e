WITH @parsed_lines,
objects AS (
    SELECT post_mode, file_week, doc, count(*) OVER (PARTITION BY post_mode, file_week) AS total
    FROM line_objects WHERE doc IS NOT NULL
)
SELECT
    post_mode, file_week, field.key AS field_name,
    CASE
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN field.type = 'VARCHAR' THEN 'string'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS line_count,
    count(*) / max(total) AS line_share
FROM objects, json_each(doc) AS field
GROUP BY ALL

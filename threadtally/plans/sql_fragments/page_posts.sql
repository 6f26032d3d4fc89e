-- requests: each page with its data array, null if unusable. page_posts: the posts on them.
requests AS (
    SELECT
        pull_id, request_id,
        CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]') END
            AS elements
    FROM (
        SELECT
            *,
            CASE WHEN status_code = 200 AND json_valid(response_text) THEN response_text END::JSON
                AS doc
        FROM api_pages
    )
),
ids AS (
    SELECT *, element ->> 'id' AS id
    FROM (
        SELECT
            pull_id, request_id,
            unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM requests
    )
    WHERE json_type(element, '$.id') = 'VARCHAR'
),
@id_numbers,
page_posts AS (SELECT * FROM ids JOIN id_numbers USING (id)),
page_marks AS (
    SELECT r.request_id, coalesce(max(p.id_number), 0) AS mark
    FROM requests r LEFT JOIN page_posts p ON p.pull_id = r.pull_id AND p.request_id < r.request_id
    GROUP BY ALL
)

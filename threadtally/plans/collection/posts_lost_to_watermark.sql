WITH @page_posts
SELECT pull_id, id_number, id, request_id, mark
FROM page_posts JOIN page_marks USING (request_id)
WINDOW post AS (PARTITION BY pull_id, id_number)
QUALIFY bool_and(id_number <= mark) OVER post
    AND row_number() OVER (post ORDER BY request_id, place) = 1

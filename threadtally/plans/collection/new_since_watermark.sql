WITH @page_posts
SELECT pull_id, id_number, arg_min(id, place) AS id, request_id, mark
FROM page_posts JOIN page_marks USING (request_id)
WHERE id_number > mark
GROUP BY ALL

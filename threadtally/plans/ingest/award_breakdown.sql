WITH @parsed_lines,
newest AS (
    SELECT * FROM lines WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY subreddit, post_mode, id)
),
awards AS (
    SELECT
        subreddit, post_mode, id,
        award ->> 'name' AS award_name,
        try_cast(award ->> 'count' AS BIGINT) AS given,
        CASE WHEN json_type(award, '$.coin_price') LIKE '%BIGINT'
            THEN try_cast(award ->> 'coin_price' AS BIGINT) ELSE 0 END AS price
    FROM (SELECT *, unnest(json_extract(doc, '$.all_awardings[*]')) AS award FROM newest)
    WHERE json_type(award, '$.name') = 'VARCHAR' AND json_type(award, '$.count') LIKE '%BIGINT'
)
SELECT
    subreddit, post_mode, award_name,
    count(DISTINCT id) AS posts, sum(given)::BIGINT AS awards, sum(given * price)::BIGINT AS coins
FROM awards WHERE given > 0 GROUP BY ALL

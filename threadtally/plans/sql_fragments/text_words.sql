-- worded: the rows of texts, with each stage from post_text to terms.
tokenized AS (
    SELECT
        post_text,
        regexp_extract_all(coalesce(post_text, ''), '[^ \t\n\v\f\r]+') AS tokens,
        [lower(regexp_replace(t, '\PL', '', 'g')) FOR t IN tokens IF regexp_matches(t, '\pL')]
            AS normalized
    FROM (SELECT DISTINCT post_text FROM texts)
),
placed_lemmas AS (
    SELECT post_text, place, coalesce(lemma, token) AS lemma
    FROM (
        SELECT post_text, unnest(normalized) AS token, generate_subscripts(normalized, 1) AS place
        FROM tokenized
    )
    LEFT JOIN lemma_forms ON form = token
),
lemmatized AS (
    SELECT
        post_text,
        list(lemma ORDER BY place) AS all_lemmas,
        list(lemma ORDER BY place) FILTER (stop IS NULL) AS kept_lemmas
    FROM placed_lemmas
    LEFT JOIN (SELECT DISTINCT lower(word) AS stop FROM stop_words) ON stop = lower(lemma)
    GROUP BY post_text
),
staged AS (
    SELECT tokenized.*, coalesce(all_lemmas, []) AS lemmas, coalesce(kept_lemmas, []) AS words
    FROM tokenized LEFT JOIN lemmatized USING (post_text)
),
worded AS (
    SELECT
        texts.*, tokens, normalized, lemmas, words,
        words || [words[i] || '_' || words[i + 1] FOR i IN range(1, len(words))] AS terms
    FROM texts JOIN staged ON texts.post_text IS NOT DISTINCT FROM staged.post_text
)

WITH @lake_posts,
texts AS (SELECT id, post_text FROM submissions),
@text_words
SELECT id, tokens, normalized, lemmas, words, terms FROM worded

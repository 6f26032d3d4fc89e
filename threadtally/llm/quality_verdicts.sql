WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step)
    GROUP BY row_id
), measured AS (
    SELECT doc_id, words, lines, len(words) AS n_words, len(lines) AS n_lines,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           coalesce(len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')), 0)
               AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_id)
), ledger AS (
    SELECT *, list_sum(list_transform([
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
        10 * n_symbols > n_words,
        5 * len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) < 4 * n_words,
        2 * len(list_filter(
            words, lambda w: regexp_matches(w, '\p{Lu}') AND NOT regexp_matches(w, '\p{Ll}')
        )) > n_words,
        2 * n_dup_lines > n_lines,
        10 * len(list_filter(
            lines, lambda line: regexp_matches(line, '^\s*([•‣◦▪·]|[-*]\s+\S)')
        )) > 9 * n_lines,
        10 * len(list_filter(
            lines, lambda line: regexp_matches(line, '(\.\.\.|…)\s*$')
        )) > 3 * n_lines,
        10 * n_dup_lines > 3 * n_lines,
        100 * len(list_filter(
            lines, lambda line: regexp_matches(line, '[.!?。！？]["''”’»)]*\s*$')
        )) < 12 * n_lines,
        n_words > 100000,
        len(list_filter(words, lambda w: regexp_full_match(
            lower(w), '[[:punct:]]*(idiots?|imbecile|losers?|morons?|scum|stupid)[[:punct:]]*'
        ))) > 0
    ], lambda failed, place: failed::BIGINT << (place - 1)))::BIGINT AS failed_rules
    FROM measured
)
-- The base policy enforces the first two rules, and the standard policy the first nine.
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules % 4 > 0 AS base_failed, failed_rules % 512 = 0 AS kept, failed_rules
FROM ledger

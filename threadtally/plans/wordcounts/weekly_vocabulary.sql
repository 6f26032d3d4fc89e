WITH @title_counts
SELECT subreddit, week_start, word, titles, occurrences, term_index FROM vocabulary

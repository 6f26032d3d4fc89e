WITH @title_pairs
SELECT *, titles / (titles_a + titles_b - titles) AS jaccard FROM shared_titles

"""Models trained on titles, comments and term counts."""

"""Word and phrase counts for titles and comments."""

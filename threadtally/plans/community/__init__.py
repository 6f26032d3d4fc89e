"""Reports on authors, posts and threads."""

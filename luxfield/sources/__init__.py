"""Data sources and storage: input directories, topics, tables and job bookmarks."""

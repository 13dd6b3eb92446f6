"""Data sources: stored tables, topics, watched folders, exported text files and replays."""

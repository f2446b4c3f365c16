"""Named jobs: each takes a session and the folder that holds the landed tables."""

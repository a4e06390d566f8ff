"""Ready-to-run jobs: each reads a folder of tables and returns one DataFrame."""

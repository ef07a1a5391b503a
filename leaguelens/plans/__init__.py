"""Named queries and batch jobs: each reads the tables under a data folder and composes
operators into one lazy plan."""

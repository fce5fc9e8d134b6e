"""Runnable jobs: each takes a session and the folder holding the tables, and
returns a DataFrame (writing tables, models or checkpoints where the job's
purpose is to store them)."""

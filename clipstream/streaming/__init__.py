"""Structured Streaming jobs: topic -> bronze, bronze -> silver, responses -> topic.

Each job runs as an available-now trigger: it drains the backlog, commits its
output and progress together under its checkpoint, and stops; the next run
resumes from the checkpoint.  This is how a scheduled refresh uses them.
"""

"""clipstream: incremental analytics over streams of video statistics on Spark.

The package turns polled video-API responses and a keyed message topic into
bronze (parsed messages), silver (cleaned, first snapshot per video), a
validated table with a quarantine of rejected rows, and gold tables of trend
scores, title keywords and hashtags.  Every step is a DataFrame or Structured
Streaming operator; batch and streaming share the same stateless transforms.
"""

__version__ = "0.1.0"

"""Batch and streaming analytics for question-and-answer forum exports on Apache Spark.

The library reads the five tables of a forum export (posts, users, comments, badges and
votes), answers analytical questions over them with the DataFrame API and Spark SQL, checks
the data for repeated rows, orphan references and stale counters, and keeps aggregates
current with Structured Streaming.  Every job is a lazy Spark plan: nothing is collected
unless the caller asks for it.
"""

__version__ = "0.1.0"

"""chirpstat: Spark-native analytics for streams and archives of social-media posts.

The library reads raw JSON feed lines or archived post documents, validates and
projects them, and counts hashtags and entity mentions per time window, in
batch and in Structured Streaming, with the same built-in column expressions.
"""

__version__ = "0.1.0"

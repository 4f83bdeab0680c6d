"""quarry: data-science jobs on Spark.

Ingestion into catalog tables, chart summary tables, text corpora preparation,
and the tweet, topic, connection and review-sentiment pipelines, written as
plain functions over DataFrames so that Catalyst plans the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]

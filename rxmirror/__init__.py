"""Sync a drug registry from a paginated web portal using Apache Spark.

Data moves through three jobs: ``extract`` (portal to topic), ``stream`` (topic to staging) and
``promote`` (staging to the main table). The README describes them and the reports built on top.
"""

__version__ = "0.2.0"

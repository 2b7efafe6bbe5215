"""An isolated workspace where a plan can run jobs without modifying its dataset."""

from pyspark.sql import SparkSession

from rxmirror.jobs.warehouse import Warehouse, set_up
from rxmirror.scratch import new_output_path
from rxmirror.sources.topics import FolderTopic, Topic
from rxmirror.streaming.subscription import Subscription


class Sandbox:
    """A new subfolder of the shared folder for tables, a topic and a streaming checkpoint."""

    def __init__(self, spark: SparkSession, purpose: str):
        root_path = new_output_path(spark, purpose)
        self.spark = spark
        self.location = f"{root_path}/tables"
        self.checkpoint = f"{root_path}/checkpoint"
        self.topic = FolderTopic(spark, f"{root_path}/topic")

    def set_up(self) -> Warehouse:
        return set_up(self.spark, self.location)

    def subscribe(self, topic: Topic) -> Subscription:
        """Return a subscription that consumes all available messages in ``topic``, then stops."""
        return Subscription(topic, self.checkpoint)

"""Results of single steps, written so that a lost executor costs one step at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.session import run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Writes the result of each step of a job as Parquet and reads it back.

    Once a result is written, nothing needs the shuffle files that led to it, so they are
    removed at once. A job then takes the room of its largest step, not that of all.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.number = spark, run_folder(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        path, before = f"{self.folder}/{self.number}", self.spark.conf.get(FREE_SHUFFLES, "false")
        self.number += 1
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

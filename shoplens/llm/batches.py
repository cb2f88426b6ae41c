"""Memory of Python tasks that read whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession


def limit_text_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand texts to Python in batches of about ``size``, however long each one is.

    Python keeps the memory of its largest batch for as long as the process lives, and
    an executor keeps several such processes beside the memory of its own.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)

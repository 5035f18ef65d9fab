"""Tables that jobs write run by run, with Spark's partitioned Parquet writer.

The last partition column, ``run``, is the time at which a write began. Each
partition shows the rows of its latest run, so a rerun replaces what it writes
again and leaves other partitions alone, and no file is ever removed. Spark
publishes the files of a write at its end: a job that stopped on the way left
nothing to see, and running it again gives the table it would have given.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def add_run(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows``; they replace what the table holds in the partitions they fall into.

    Without ``parts`` they replace the whole table, also if there are none.
    """
    run = time.time_ns()
    if parts:
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy(*parts, "run").parquet(path)
    else:
        rows.write.parquet(f"{path}/run={run}")


def read_runs(
    spark: SparkSession, path: str, schema: StructType, *parts: str, only: Iterable[object] | None = None
) -> DataFrame:
    """The current rows of a table written with ``add_run`` and the same ``parts``; none if nothing was written yet.

    ``schema`` covers all columns, those of the partitions included. With
    ``only``, no folders but those of these values of the first part are listed.
    """
    wanted = path if only is None else f"{path}/{parts[0]}={{{','.join(sorted(map(str, only)))}}}"
    try:
        rows = spark.read.schema(StructType([*schema, StructField("run", LongType())])).option("basePath", path).parquet(wanted)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in schema])
    if not parts:
        runs = re.findall(r"/run=(\d+)/", "\n".join(rows.inputFiles()))
        return rows.where(F.col("run") == max(map(int, runs), default=0)).select(*schema.names)
    folders = {file.rsplit("/", 1)[0] for file in rows.inputFiles()}
    if len({folder.rsplit("/", 1)[0] for folder in folders}) == len(folders):
        # No partition was written again, so every row is current.
        return rows.select(*schema.names)
    latest = rows.groupBy(*[F.col(p).alias(f"latest_{p}") for p in parts]).agg(F.max("run").alias("latest_run"))
    current = [F.col(p).eqNullSafe(F.col(f"latest_{p}")) for p in (*parts, "run")]
    # One small row per partition. Sorted or hashed by partition instead, all rows of one would meet in one task.
    return rows.join(F.broadcast(latest), current, "left_semi").select(*schema.names)


def partition_values(spark: SparkSession, path: str, schema: StructType, folders: str, part: str) -> set[str]:
    """The values of ``part`` in the names of the table's folders that match the pattern ``folders``; no file is opened."""
    try:
        files = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{folders}").inputFiles()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return set(re.findall(rf"/{part}=([^/]*)/", "\n".join(files)))

"""Report and dump sinks.

A report folder holds one folder for each *edition*. Reports in append mode add to the current
edition, and a report in overwrite mode begins a new one, so the current edition's folder holds
only that report. Earlier editions stay where they are until someone removes them; nothing here
deletes files. Rows are ``(report_seq, report_key, line_no, line)``, where ``report_seq``
increases with every write.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.functions.render import tuple_line

LINES = "report_seq long, report_key string, line_no int, line string"


def current_edition(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest edition, which holds the reports that count; ``None`` before the first."""
    try:
        files = spark.read.schema(LINES).parquet(path).inputFiles()
    except AnalysisException:
        return None
    editions = [int(found[1]) for file in files if (found := re.search(r"/edition=(\d+)/[^/]*$", file))]
    return os.path.join(path, f"edition={max(editions)}") if editions else None


def write_report(lines: DataFrame, path: str, mode: str = "append", report_key: str | None = None) -> int:
    """Write report lines (``line_no``, ``line``, optional ``report_key``); returns the sequence number."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be append or overwrite")
    seq = time.time_ns()
    folder = current_edition(lines.sparkSession, path) if mode == "append" else None
    if "report_key" not in lines.columns:
        lines = lines.withColumn("report_key", F.lit(report_key).cast("string"))
    out = lines.select(F.lit(seq).cast("long").alias("report_seq"), "report_key", F.col("line_no").cast("int").alias("line_no"), "line")
    out.write.mode("append").parquet(folder or os.path.join(path, f"edition={seq}"))
    return seq


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The current report lines of a folder with ``run``: 1 for the oldest write, then 2, ..."""
    lines = spark.read.schema(LINES).parquet(current_edition(spark, path) or path)
    # One row per write, so the window sorts only the number of writes.
    runs = lines.select("report_seq").distinct()
    runs = runs.select("report_seq", F.row_number().over(Window.orderBy("report_seq")).cast("int").alias("run"))
    return lines.join(runs, "report_seq").select("run", "report_key", "line_no", "line")


def dump_lines(df: DataFrame) -> DataFrame:
    """Every row as one tuple-style text line, in the column ``line``."""
    return df.select(tuple_line(df).alias("line"))

"""Latest exported version of each report id.

Publishers re-export a report with a newer ``updated_on`` when it changes.
The current version of an id is its row with the latest ``updated_on``;
between different rows with the same latest time, the one from the later
file (``source_file`` compared as text) wins, and after that the remaining
columns decide, so the choice is repeatable.  The reduction is a
``max_by`` aggregate keyed by id, which combines map-side: an id exported
millions of times never has its rows gathered in one task.

Because "latest wins" is associative, commutative and idempotent, merging
files one at a time in any order, merging them all at once, or merging a
file twice all give the same table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMNS = ("id", "case_number", "date", "arrest", "updated_on", "source_file")
VERSION_DDL = ("id bigint, case_number string, date string, arrest boolean, "
               "updated_on timestamp_ntz, source_file string")


def versions(reports: DataFrame) -> DataFrame:
    """Rows that carry a version: non-NULL id and ``updated_on``."""
    return (reports.where(F.col("id").isNotNull() & F.col("updated_on").isNotNull())
                   .select(*VERSION_COLUMNS))


def latest(rows: DataFrame) -> DataFrame:
    """One row per id: the latest version."""
    order = F.struct("updated_on", "source_file", "case_number", "date", "arrest")
    row = F.struct(*[c for c in VERSION_COLUMNS if c != "id"])
    return (rows.groupBy("id").agg(F.max_by(row, order).alias("v"))
                .select("id", *[F.col(f"v.{c}").alias(c) for c in VERSION_COLUMNS if c != "id"]))


def merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The table after merging ``incoming`` rows into ``current``."""
    rows = versions(incoming)
    if current is not None:
        rows = current.select(*VERSION_COLUMNS).unionByName(rows)
    return latest(rows)


class VersionTable:
    """A persistent id-keyed table of latest versions.

    Each merge writes a complete new snapshot under ``root/snapshot=<n>``
    and only then becomes visible, so a merge that dies half-way leaves the
    previous snapshot as the table; a snapshot is never overwritten while
    it is read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _snapshots(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            m = re.fullmatch(r"snapshot=(\d+)", status.getPath().getName())
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if m and fs.exists(done):
                out.append(int(m.group(1)))
        return sorted(out)

    def read(self) -> DataFrame | None:
        snaps = self._snapshots()
        if not snaps:
            return None
        return self.spark.read.schema(VERSION_DDL).parquet(f"{self.root}/snapshot={snaps[-1]}")

    def merge(self, incoming: DataFrame) -> DataFrame:
        snaps = self._snapshots()
        nxt = (snaps[-1] + 1) if snaps else 0
        merge(self.read(), incoming).write.mode("overwrite").parquet(f"{self.root}/snapshot={nxt}")
        return self.read()


# The same table as plain SQL over ``chicago_reports``.  The tie-break
# after the file orders NULL below any value, as the DataFrame ordering does.
LATEST_VERSIONS_SQL = """
SELECT id, v.case_number, v.date, v.arrest, v.updated_on, v.source_file FROM (
  SELECT id, arg_max({'case_number': case_number, 'date': date, 'arrest': arrest,
                      'updated_on': updated_on, 'source_file': source_file},
                     (updated_on, source_file, case_number IS NOT NULL, case_number,
                      date IS NOT NULL, date, arrest IS NOT NULL, arrest)) AS v
  FROM chicago_reports WHERE id IS NOT NULL AND updated_on IS NOT NULL GROUP BY id)"""

"""The download manifest: one row per dataset a portal publishes.

Columns are ``city, dataset, result_id, homepage_url, download_url``.  The
manifest is written as headered CSV and as JSON (one folder per city) for
the downloader, and read back as (file name, URL) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_DDL = ("city string, dataset string, result_id string, homepage_url string, "
                "download_url string")


def file_name(dataset: Column) -> Column:
    """Dataset title to file name: each space becomes ``_``, each ``:`` is
    removed."""
    return F.replace(F.replace(dataset, F.lit(" "), F.lit("_")), F.lit(":"), F.lit(""))


def city_key(city: Column) -> Column:
    """City to storage key: lower case, spaces as ``_``."""
    return F.replace(F.lower(city), F.lit(" "), F.lit("_"))


def city_title(city: Column) -> Column:
    return F.initcap(city)


def dataset_slugs(manifest: DataFrame) -> DataFrame:
    """File names, city keys and the raw and converted paths of every
    manifest row (repeats kept)."""
    fname = file_name(F.col("dataset"))
    key = city_key(F.col("city"))
    return manifest.select(
        "dataset", fname.alias("fname"), key.alias("city_key"),
        city_title(F.col("city")).alias("city_title"),
        F.concat(F.lit("raw/"), key, F.lit("/"), fname, F.lit(".csv")).alias("raw_path"),
        F.concat(F.lit("converted/"), key, F.lit("/"), fname).alias("converted_path"))


#: White space around a title is part of it.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class ManifestMismatchError(RuntimeError):
    """The CSV and JSON copies of the manifest disagree."""


def write_manifest(manifest: DataFrame, root: str) -> None:
    """Replace the manifest's headered CSV and JSON copies, one folder per city."""
    out = manifest.withColumn("city_key", city_key(F.col("city")))
    whole = {"partitionOverwriteMode": "static"}  # cities that left the manifest go too
    (out.write.mode("overwrite").options(**whole, **CSV_FORMAT).partitionBy("city_key").csv(f"{root}/csv"))
    out.write.mode("overwrite").options(**whole).partitionBy("city_key").json(f"{root}/json")


def read_manifest(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    schema = MANIFEST_DDL + ", city_key string"
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_FORMAT).csv(f"{root}/csv")
    return reader.json(f"{root}/json")


def downloads(manifest: DataFrame) -> DataFrame:
    """(file name, URL) pairs for the downloader, with city and title."""
    return manifest.select("city", "dataset", file_name(F.col("dataset")).alias("fname"),
                           F.col("download_url").alias("url"))


def round_trip(spark: SparkSession, manifest: DataFrame, root: str) -> DataFrame:
    """Write both copies, read both back, check they hold the same rows
    (as multisets) and return the downloader's view of the CSV copy."""
    write_manifest(manifest, root)
    cols = ["city", "dataset", "result_id", "homepage_url", "download_url"]
    from_csv = read_manifest(spark, root, "csv").select(*cols)
    from_json = read_manifest(spark, root, "json").select(*cols)
    diff = from_csv.exceptAll(from_json).unionByName(from_json.exceptAll(from_csv))
    if not diff.isEmpty():
        raise ManifestMismatchError("CSV and JSON copies of the manifest differ")
    return downloads(from_csv)


# The downloader's pairs as plain SQL over ``portal_manifest``.
DOWNLOADS_SQL = """
SELECT city, dataset, replace(replace(dataset, ' ', '_'), ':', '') AS fname, download_url AS url
FROM portal_manifest"""

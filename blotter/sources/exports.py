"""Raw CSV export files, held as one row per physical line.

The ``export_lines`` table has ``file_path, line_no, line``.  Every job here
treats a file as the set of its lines: the header is line 1, joined back to
the file's data lines by ``file_path`` (the header side is one row per
file, so adaptive execution broadcasts it once its runtime size is known
to be small, and splits a very large file's lines across tasks otherwise).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.csvtext import (csv_fields, ends_in_open_quote,
                                       field_count, strip_line_break,
                                       trim_space)
from blotter.functions.dates import CHICAGO_DATE_PATTERN
from blotter.profiles import LAYOUTS, layout_key, typed_column_name


class UnfittingHeaderError(ValueError):
    """Raised in strict mode when export files have headers that fit no
    declared layout."""


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with the trailing carriage return removed."""
    return lines.select("file_path", "line_no", strip_line_break(F.col("line")).alias("line"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names as written, in order."""
    return (clean_lines(lines).where(F.col("line_no") == 1)
                              .select("file_path", csv_fields(F.col("line")).alias("names")))


def fitting_layout(names: Column) -> Column:
    """Name of the declared layout whose header names equal ``names``
    (trimmed, lower-cased) in order; NULL when none fits."""
    keys = F.transform(names, lambda n: F.lower(trim_space(n)))
    out = F.lit(None).cast("string")
    for layout, cols in reversed(list(LAYOUTS.items())):
        expected = F.array(*[F.lit(layout_key(name)) for name, _ in cols])
        out = F.when(keys == expected, F.lit(layout)).otherwise(out)
    return out


def route_layouts(lines: DataFrame, path_rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per file: its fitting layout (or NULL) and header width.

    By default the header alone decides and the path never does.  With
    ``path_rules`` (``(substring, layout)`` pairs, first match wins) a
    file whose path contains a substring is given that layout instead,
    for publishers whose headers cannot be trusted."""
    head = headers(lines)
    layout = fitting_layout(F.col("names"))
    if path_rules:
        by_path = F.lit(None).cast("string")
        for needle, name in reversed(path_rules):
            by_path = F.when(F.instr(F.col("file_path"), needle) > 0, F.lit(name)).otherwise(by_path)
        layout = by_path
    return head.select("file_path", layout.alias("layout"),
                       F.size("names").cast("int").alias("columns"))


def require_fitting(routed: DataFrame) -> None:
    """Strict mode: raise an error naming every file that fits no layout
    (one path per file reaches the Spark driver, never line data)."""
    bad = [r["file_path"] for r in
           routed.where(F.col("layout").isNull()).select("file_path").orderBy("file_path").collect()]
    if bad:
        raise UnfittingHeaderError(
            f"{len(bad)} export file(s) have a header that fits no layout: " + ", ".join(bad))


def _layout_width() -> Column:
    return F.create_map(*[x for name, cols in LAYOUTS.items()
                          for x in (F.lit(name), F.lit(len(cols)))])


def data_lines(lines: DataFrame, routed: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with their file's layout, field
    count and open-quote flag."""
    body = clean_lines(lines).where((F.col("line_no") > 1) & (F.col("line") != ""))
    return (body.join(routed.select("file_path", "layout"), "file_path", "left")
                .withColumn("fields", field_count(F.col("line")))
                .withColumn("open_quote", ends_in_open_quote(F.col("line")))
                .withColumn("malformed",
                            (F.col("fields") != _layout_width()[F.col("layout")]) | F.col("open_quote")))


def conversion_summary(lines: DataFrame, routed: DataFrame) -> DataFrame:
    """Per file: layout, non-empty data lines and malformed lines (NULL when
    no layout fits)."""
    body = data_lines(lines, routed)
    per_file = body.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("malformed")).alias("malformed_lines"))
    return (routed.select("file_path", "layout")
                  .join(per_file, "file_path", "left")
                  .select("file_path", "layout",
                          F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                          F.when(F.col("layout").isNotNull(),
                                 F.coalesce("malformed_lines", F.lit(0)).cast("bigint"))
                           .alias("malformed_lines")))


def _typed(value: Column, type_name: str) -> Column:
    empty_to_null = F.when(value != "", value)
    if type_name == "timestamp_ntz":
        return F.try_to_timestamp(empty_to_null, F.lit(CHICAGO_DATE_PATTERN)).cast("timestamp_ntz")
    return empty_to_null.try_cast(type_name)


def typed_rows(body: DataFrame, layout: str) -> DataFrame:
    """Well-formed lines of one layout as typed columns named the way the
    typed tables are (``AREA `` becomes ``area``).  Cells that do not parse
    as their declared type become NULL."""
    cols = LAYOUTS[layout]
    fields = csv_fields(F.col("line"))
    return (body.where((F.col("layout") == layout) & ~F.col("malformed"))
                .select(F.col("file_path").alias("source_path"),
                        *[_typed(F.element_at(fields, i + 1), t).alias(typed_column_name(n))
                          for i, (n, t) in enumerate(cols)]))


def write_converted(lines: DataFrame, routed: DataFrame, root: str) -> None:
    """Write one typed dataset per layout, partitioned by source file, so
    rewriting a file replaces exactly that file's output; malformed lines go
    to a side output with their file and line number, and files that fit no
    layout are listed by name."""
    # Parsed once, reused by every layout's write and the side outputs;
    # lost blocks are recomputed from the lines.
    body = data_lines(lines, routed).persist(StorageLevel.MEMORY_AND_DISK)
    for layout in LAYOUTS:
        (typed_rows(body, layout)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_path").parquet(f"{root}/converted/{layout}"))
    (body.where(F.col("malformed") & F.col("layout").isNotNull())
         .select("file_path", "line_no", "line", "layout", "fields", "open_quote")
         .write.mode("overwrite").parquet(f"{root}/malformed"))
    (routed.where(F.col("layout").isNull()).select("file_path")
           .write.mode("overwrite").parquet(f"{root}/unfitting"))
    body.unpersist()


def line_defects(lines: DataFrame) -> DataFrame:
    """Per file: all lines, blank lines, short and long data lines against
    the header's width, lines ending inside a quote, whether the last line
    is bad, and whether the header fits a declared layout."""
    cleaned = clean_lines(lines)
    head = headers(lines).select("file_path", F.size("names").alias("expected"),
                                 fitting_layout(F.col("names")).isNotNull().alias("header_fits"))
    flagged = (cleaned.join(head, "file_path", "left")
                      .withColumn("blank", F.col("line") == "")
                      .withColumn("n", field_count(F.col("line")))
                      .withColumn("is_data", (F.col("line_no") > 1) & ~F.col("blank"))
                      .withColumn("short", F.col("is_data") & (F.col("n") < F.col("expected")))
                      .withColumn("long", F.col("is_data") & (F.col("n") > F.col("expected")))
                      .withColumn("open", ends_in_open_quote(F.col("line"))))
    bad = F.coalesce(F.col("short") | F.col("long") | F.col("open"), F.lit(False))
    return (flagged.groupBy("file_path")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count_if(F.col("blank")).alias("blank"),
                        F.count_if(F.col("short")).alias("short"),
                        F.count_if(F.col("long")).alias("long"),
                        F.count_if(F.col("open")).alias("open_quote"),
                        F.max_by(bad, F.col("line_no")).alias("last_line_bad"),
                        F.first("header_fits", ignorenulls=True).alias("header_fits"))
                   .withColumn("header_fits", F.coalesce("header_fits", F.lit(False))))


def header_names(lines: DataFrame) -> DataFrame:
    """Header names per file and position with the project's own
    normalization: lower-case, each space made ``_``, nothing else."""
    return (headers(lines)
            .select("file_path", F.posexplode("names").alias("pos", "raw_name"))
            .select("file_path", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                    F.replace(F.lower("raw_name"), F.lit(" "), F.lit("_")).alias("name")))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Narrowest type (boolean, int, bigint, double, string) holding every
    non-empty value of each header position over the file's well-formed
    data lines; one row per file and position.  Cells are exploded and
    reduced by a map-side-combined aggregate on (file, position)."""
    head = headers(lines).select("file_path", "names", F.size("names").alias("width"))
    body = (clean_lines(lines).where((F.col("line_no") > 1) & (F.col("line") != ""))
                              .join(head.select("file_path", "width"), "file_path")
                              .where(field_count(F.col("line")) == F.col("width"))
                              .where(~ends_in_open_quote(F.col("line"))))
    cells = (body.select("file_path", F.posexplode(csv_fields(F.col("line"))).alias("pos", "v"))
                 .where(F.col("v") != ""))
    v = F.col("v")
    is_integer = v.rlike(r"^[+-]?[0-9]+$")
    # A cast alone also takes type suffixes, as in 1D or 08F.
    is_decimal = v.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    stats = (cells.groupBy("file_path", "pos")
                  .agg(F.count(F.lit(1)).alias("non_empty"),
                       F.bool_and(F.lower(v).isin("true", "false")).alias("b"),
                       F.bool_and(is_integer & v.try_cast("int").isNotNull()).alias("i"),
                       F.bool_and(is_integer & v.try_cast("bigint").isNotNull()).alias("l"),
                       F.bool_and(is_decimal & v.try_cast("double").isNotNull()).alias("d")))
    kind = (F.when(F.col("non_empty").isNull() | (F.col("non_empty") == 0), "string")
             .when(F.col("b"), "boolean").when(F.col("i"), "int").when(F.col("l"), "bigint")
             .when(F.col("d"), "double").otherwise("string"))
    names = head.select("file_path", F.posexplode("names").alias("pos", "name"))
    return (names.join(stats, ["file_path", "pos"], "left")
                 .select("file_path", (F.col("pos") + 1).cast("int").alias("position"), "name",
                         kind.alias("type"),
                         F.coalesce("non_empty", F.lit(0)).cast("bigint").alias("non_empty")))

"""blotter: a PySpark engine for city crime-report exports.

Raw exports from several city portals arrive in different layouts. blotter
reads them, parses their date and address text with native Spark
expressions, removes exact repeats, conforms every source to one
nine-column incident schema, stores the layers as month-partitioned
Parquet that can be rebuilt a period at a time, and produces marts,
reports and data-quality checks with the DataFrame API.

Subpackages:

* ``functions``  -- Column builders (dates, streets, labels, CSV text).
* ``sources``    -- readers for report tables, export lines, manifests
                    and stored catalog pages.
* ``operators``  -- DataFrame-to-DataFrame steps (organize, conform,
                    stage, dedupe, quality checks, version merge,
                    case linking, sketches, the arrest model).
* ``plans``      -- marts, reports and storage jobs built from operators.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one function per job, taking (spark, tables_dir).
"""

__version__ = "0.1.0"

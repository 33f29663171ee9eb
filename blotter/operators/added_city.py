"""Bring a source without a conformed mapping into the shared schema by a
mapping that the user declares."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.labels import AGE_SENTINEL
from blotter.functions.streets import fill_missing
from blotter.profiles import SourceProfile


class MissingColumnsError(ValueError):
    """Raised when a mapping names columns that the source lacks."""


def mapped_source(source: SourceProfile, raw: DataFrame, columns: Mapping[str, str], address: str,
                  street_rule: Callable[[Column], Column], staged_years: tuple[int, int]) -> SourceProfile:
    """``source`` with a mapping, ready to be conformed, staged and summarized.

    ``columns`` names the raw column of each conformed one; those left out
    are NULL, and a ``victim_age`` left out is the sentinel for unknown.
    ``street_rule`` gets the address, ``'UNKNOWN'`` where it is NULL.
    """
    missing = sorted({*columns.values(), address, source.date_column} - set(raw.columns))
    if missing:
        raise MissingColumnsError(f"{source.table} has no column {', '.join(missing)}, which the mapping of {source.city} names")

    def value(name: str) -> Column:
        if name in columns:
            return F.col(columns[name])
        return F.lit(AGE_SENTINEL if name == "victim_age" else None)

    names = ("id", "type", "description", "status", "area", "victim_age")
    mapping = {name: lambda name=name: value(name) for name in names}
    mapping["street"] = lambda: street_rule(fill_missing(F.col(address)))
    return replace(source, mapping=mapping, staged_years=staged_years)

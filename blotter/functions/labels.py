"""Small value mappings used by staging and the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age publishers use for "no victim age recorded".
AGE_SENTINEL = 9999


def sentinel_to_null(age: Column, sentinel: int = AGE_SENTINEL) -> Column:
    """The sentinel age becomes NULL; every other value, zero and negative
    ages included, is kept."""
    return F.nullif(age, F.lit(sentinel))


def boolean_text(flag: Column) -> Column:
    """``true``/``false`` text of a boolean; NULL stays NULL."""
    return F.when(flag, F.lit("true")).when(~flag, F.lit("false"))


def arrest_label(status: Column) -> Column:
    """``'arrested'`` for status ``'true'``, ``'no arrest'`` for ``'false'``,
    NULL otherwise."""
    return (F.when(status == F.lit("true"), F.lit("arrested"))
             .when(status == F.lit("false"), F.lit("no arrest")))

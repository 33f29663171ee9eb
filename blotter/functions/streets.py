"""Street-name rules for address text, as native array expressions.

Tokens are the text split on ASCII white space with empty pieces dropped;
results join tokens with single spaces.  The text is tokenized once per
rule and every step is a built-in higher-order or array function, so the
rules run inside the JVM without a Python worker.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction tokens that anchor the street name (case-sensitive).
DIRECTION_TOKENS = ("N", "E", "W", "S")

# Direction and service-road markers deleted before anchoring, in order.
MARKER_SUBSTRINGS = (" NB", " EB", " WB", " SB", " SVRD")

# Value a missing address is given before any rule applies.
MISSING_STREET = "UNKNOWN"


def tokens(text: Column) -> Column:
    """Array of non-empty pieces of ``text`` split on ASCII white space."""
    return F.filter(F.split(text, r"\s+"), lambda piece: piece != F.lit(""))


def fill_missing(text: Column) -> Column:
    """NULL address becomes ``'UNKNOWN'``."""
    return F.coalesce(text, F.lit(MISSING_STREET))


def street_by_position(text: Column) -> Column:
    """Drop the first two tokens (house number and direction).

    ``012XX W MADISON ST`` gives ``MADISON ST``.  Fewer than three tokens
    return the input unchanged."""
    toks = tokens(text)
    n = F.size(toks)
    return F.when(n >= 3, F.array_join(F.slice(toks, F.lit(3), n - 2), " ")).otherwise(text)


def _after_anchor(toks: Column) -> Column:
    n = F.size(toks)
    direction = F.array_position(
        F.transform(toks, lambda t: t.isin(*DIRECTION_TOKENS)), True)
    digits = F.array_position(
        F.transform(toks, lambda t: t.rlike("^[0-9]+$")), True)
    anchor = F.coalesce(F.nullif(direction, F.lit(0)), F.nullif(digits, F.lit(0)))
    rest = F.array_join(F.slice(toks, anchor + 1, F.greatest(n - anchor, F.lit(0))), " ")
    return (F.when(anchor.isNotNull(), rest)
             .when(n > 0, F.element_at(toks, -1))
             .otherwise(F.lit("")))


def street_by_anchor(text: Column) -> Column:
    """Tokens after the first direction token (N, E, W, S); failing that,
    after the first all-digit token; failing that, the last token alone.
    No tokens give ``''``."""
    return _after_anchor(tokens(text))


def strip_markers(text: Column) -> Column:
    """Delete the marker substrings, each everywhere, in their fixed order."""
    out = text
    for marker in MARKER_SUBSTRINGS:
        out = F.replace(out, F.lit(marker), F.lit(""))
    return out


def street_strip_markers(text: Column) -> Column:
    """Delete direction/service-road markers, then anchor as
    :func:`street_by_anchor`.  Deletion is by substring, so ``10 EBONY LN``
    gives ``LN``."""
    return street_by_anchor(strip_markers(text))


def street_strip_marker_tokens(text: Column) -> Column:
    """Like :func:`street_strip_markers`, but a marker is removed only as a
    whole token, so ``10 EBONY LN`` keeps ``EBONY LN``."""
    markers = [m.strip() for m in MARKER_SUBSTRINGS]
    kept = F.filter(tokens(text), lambda t: ~t.isin(*markers))
    return _after_anchor(kept)


def street_after(words: str):
    """A rule that keeps what follows the first ``words``, or the whole text without them."""
    def rule(text: Column) -> Column:
        at = F.instr(text, words)
        return F.when(at > 0, F.substring(text, at + len(words), F.length(text))).otherwise(text)
    return rule


STREET_RULES = {
    "position": street_by_position,
    "anchor": street_by_anchor,
    "strip_markers": street_strip_markers,
    "strip_marker_tokens": street_strip_marker_tokens,
}


def python_rule(fn):
    """Wrap a plain Python ``str -> str`` address parser as a Column rule.

    For a source whose rule cannot be written with built-in expressions: the
    function runs in Arrow batches (a pandas UDF), never row by row through
    pickling.  NULL input gives NULL."""
    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else fn(t))

    return lambda text: apply(text)

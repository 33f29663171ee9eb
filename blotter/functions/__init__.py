"""Column builders: every function takes and returns ``Column`` objects, so
all parsing stays inside the JVM and whole-stage code generation."""

from blotter.functions.dates import (day_of, month_start, parse_event_time,
                                     period_key)
from blotter.functions.labels import (arrest_label, boolean_text,
                                      sentinel_to_null)
from blotter.functions.streets import (street_by_anchor, street_by_position,
                                       street_strip_markers, tokens)

__all__ = [
    "arrest_label", "boolean_text", "day_of", "month_start",
    "parse_event_time", "period_key", "sentinel_to_null", "street_by_anchor",
    "street_by_position", "street_strip_markers", "tokens",
]

"""Event-time text parsing for the transaction feed.

The feed writes event times in four layouts. A text is parsed by the first
layout that matches the whole text; anything else (outer spaces, fractions of a
second, ISO 'T' separators, epoch numbers, two-digit years, impossible dates,
hour 24) gives NULL. ``try_to_timestamp`` does this strictly and never raises,
so the chain stays valid under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's event-time layouts, in the order they are tried (layout number = index).
FEED_LAYOUTS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "yyyy/MM/dd",
    "dd-MMM-yyyy HH:mm:ss",
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A sign before a year, which the parser would take for a year of five digits or more, or before Christ.
_SIGNED_YEAR = r"\+|^\s*-|/-|--"


def _unsigned(text: Column) -> Column:
    """The text, or NULL if its year has a sign: the layouts have four-digit years."""
    return F.when(~text.rlike(_SIGNED_YEAR), text)


def parse_timestamp(text: Column | str, layouts: Sequence[str] = FEED_LAYOUTS) -> Column:
    """Timestamp from text by the first matching layout; NULL when none matches.

    Month names match in any case. The text is read in the session time zone,
    which the jobs pin to UTC.
    """
    t = _unsigned(_as_col(text))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in layouts])


def matched_layout(text: Column | str, layouts: Sequence[str] = FEED_LAYOUTS) -> Column:
    """Index of the first layout that parses the text, NULL when none does."""
    t = _unsigned(_as_col(text))
    expr = None
    for i, fmt in enumerate(layouts):
        cond = F.try_to_timestamp(t, F.lit(fmt)).isNotNull()
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def render_layout(ts: Column | str, layout: Column, layouts: Sequence[str] = FEED_LAYOUTS) -> Column:
    """Render a timestamp as text in the layout picked by an integer column."""
    t = _as_col(ts)
    expr = None
    for i, fmt in enumerate(layouts):
        cond = layout == F.lit(i)
        val = F.date_format(t, fmt)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr

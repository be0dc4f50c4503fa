"""Customer location names.

Locations arrive as typed: with stray case, outer white space and the odd long
free text. ``canonical_location`` maps a text onto the canonical list after
trimming outer white space (any Unicode white space) and ignoring case, and
sends everything else, NULL included, to a default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The canonical customer locations of the shop.
CANONICAL_LOCATIONS: tuple[str, ...] = (
    "North Harbor",
    "Ridgeview",
    "Lakemont",
    "Pinecrest",
    "Stonebridge",
    "Eastfield",
    "Westbrook",
    "Silverton",
    "Maplewood",
    "Brightwater",
    "Kestrel Bay",
    "Nørrevik",
)

UNKNOWN_LOCATION = "UNKNOWN"

# Sharp s and the Latin ligatures, with the letters that Unicode case folding makes of them.
FOLDED_TO_SEVERAL = {"ß": "ss", "ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl", "ﬅ": "st", "ﬆ": "st"}

# Leading or trailing runs of Unicode white space.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _OUTER_SPACE, "")


def fold(c: Column | str) -> Column:
    """Comparison key of a location text: outer space removed, case folded.

    Letters with two lower-case forms (long s, final sigma) are brought to one, and letters that fold to several to these."""
    folded = F.translate(F.lower(strip_outer_space(c)), "ſς", "sσ")
    for letter, plain in FOLDED_TO_SEVERAL.items():
        folded = F.replace(folded, F.lit(letter), F.lit(plain))
    return folded


def canonical_location(
    c: Column | str,
    names: Sequence[str] = CANONICAL_LOCATIONS,
    default: str = UNKNOWN_LOCATION,
) -> Column:
    """Canonical name for a raw location text, or ``default`` (also for NULL)."""
    pairs = []
    for name in names:
        pairs += [F.lit(name.lower()), F.lit(name)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, fold(c)), F.lit(default))

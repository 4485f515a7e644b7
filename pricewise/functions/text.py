"""Text expressions: Unicode white-space stripping and folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, Ogham space mark, the en quad to hair space
# range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space. Written so that the same class
# works in Java and RE2 regular expressions.
WHITE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``F.trim`` only removes ASCII spaces, which leaves tabs, line breaks and
    no-break spaces on padded payer names.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, STRIP_PATTERN, "")


def collapse_ws(c: Column | str) -> Column:
    """Replace each run of white space by one space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, f"{WHITE_SPACE}+", " ")


def fold_text(c: Column | str) -> Column:
    """Lower-case, trim and collapse white space: the key under which two
    spellings of a description or a hospital name count as the same text.

    Collapsing first turns any leading or trailing run into one space, which
    the plain trim then removes: one regular-expression pass instead of two."""
    return F.lower(F.trim(collapse_ws(c)))


def is_ascii_digits(c: Column) -> Column:
    """True for a non-empty string of ASCII digits only."""
    return c.rlike("^[0-9]+$")

"""The redaction mask: every character becomes ``x`` except six whitespace characters.

Length (in code points) and word boundaries survive, so a masked document keeps its
layout while no original character remains.  The expression is a JVM-side
``regexp_replace`` and stays inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a mask keeps: space, tab, line feed, vertical tab, form feed, carriage return.
KEPT_WHITESPACE = " \t\n\x0b\x0c\r"

# Java regular expression matching one code point that is not kept.  Java matches a
# surrogate pair as one code point, so an emoji becomes a single ``x``.
MASK_PATTERN = r"[^ \t\n\x0B\f\r]"


def mask_value(col: Column | str) -> Column:
    """Mask the text form of ``col``; null stays null and the result is a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), MASK_PATTERN, "x")

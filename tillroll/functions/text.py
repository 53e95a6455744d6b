"""Text normalisation used for matching statuses and e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import STATUSES

# Characters removed from both ends when a value is "trimmed":
# space, tab, line feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"


def _as_column(value: "Column | str") -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip_blanks(value: "Column | str") -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_as_column(value), F.lit(WHITESPACE))


def canonical_status(value: "Column | str", other: "str | None" = None) -> Column:
    """Map a raw status spelling to Completed, Cancelled or Returned.

    Surrounding blanks are removed and case is ignored. A value matching none
    of them becomes ``other`` (null by default).
    """
    key = F.lower(strip_blanks(value))
    result = F.lit(other) if other is not None else F.lit(None).cast("string")
    for status in reversed(STATUSES):
        result = F.when(key == F.lit(status.lower()), F.lit(status)).otherwise(result)
    return result


def email_key(value: "Column | str") -> Column:
    """E-mail address without surrounding blanks, in lower case."""
    return F.lower(strip_blanks(value))

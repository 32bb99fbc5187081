"""Text-to-number rules for the exported measures.

A measure counts as a number only when its trimmed text is a plain decimal
numeral such as ``-9999``, ``21.4`` or ``.5``.  Empty text, ``NaN``, comma
decimals (``21,4``) and other junk give null.  ``-9999`` is a number: the
export's missing-value marker is left for the validity floor to reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits with an optional fraction.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A whole number: optional sign and digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# A calendar date written YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Texts that mean "no value" in the export besides null and empty text.
MISSING_TEXTS = ("NaN", "nan")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeral(c) -> Column:
    """The double value of a decimal numeral, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_NUMERAL), t.cast("double"))


def whole_number(c) -> Column:
    """The bigint value of a whole number that fits 64 bits, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def is_missing(c) -> Column:
    """True where the export has no value: null, empty, NaN or nan."""
    x = _col(c)
    return x.isNull() | (x == "") | x.isin(*MISSING_TEXTS)


def is_marker(c, marker: float = -9999.0) -> Column:
    """True where the trimmed text is the missing-value marker as a number."""
    return F.coalesce(numeral(c) == F.lit(marker), F.lit(False))

"""Byte/text conversion of message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_utf8(charset: str) -> bool:
    return charset.replace("-", "").replace("_", "").upper() == "UTF8"


def decode_bytes(c, charset: str = "UTF-8") -> Column:
    """Bytes to text.

    UTF-8 bytes are taken as they are (invalid sequences are left for the
    JSON parser to reject); any other charset goes through ``decode``.
    """
    x = _col(c)
    return x.cast("string") if _is_utf8(charset) else F.decode(x, charset)


def display_text(c) -> Column:
    """Bytes read as UTF-8 for display: each invalid byte becomes U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def encode_text(c, charset: str = "UTF-8", replacement: str | None = None) -> Column:
    """Text to bytes in ``charset``.

    With ``replacement`` set (ISO-8859-1 only), characters outside Latin-1
    are written as that text instead of failing the job.
    """
    x = _col(c)
    if replacement is not None:
        if charset.upper().replace("_", "-") not in ("ISO-8859-1", "LATIN1", "LATIN-1"):
            raise ValueError("replacement is only supported for ISO-8859-1")
        x = F.regexp_replace(x, "[^\\x{00}-\\x{FF}]", replacement)
    return F.encode(x, charset)


def fingerprint(c) -> list[Column]:
    """Columns ``_h1``, ``_h2``, ``_n`` that identify a byte string.

    Two differently seeded 64-bit xxHash values and the length: 20 bytes
    per row to shuffle instead of the payload.  For 10^12 distinct payloads
    the chance that any two collide is below 10^-14; equal fingerprints are
    taken as equal bytes.
    """
    x = _col(c)
    return [
        F.xxhash64(x).alias("_h1"),
        F.xxhash64(F.lit("second"), x).alias("_h2"),
        F.octet_length(x).alias("_n"),
    ]

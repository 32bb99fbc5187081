"""Words of UTF-8 texts, taken on the bytes.

Only A to Z are lower-cased, so every byte of a character outside ASCII stays
as it is and the byte tables below work on whole texts at C speed.
"""

from __future__ import annotations


def _word_byte(b: int) -> int:
    if 65 <= b <= 90:
        return b + 32
    return b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32


WORD_BYTES = bytes(_word_byte(b) for b in range(256))


def letter_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters outside ASCII, lower-cased."""
    return text.translate(WORD_BYTES).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, lower-cased."""
    return text.lower().split()

"""Byte-level BPE tokens from a public rank file.

The rank file is read once where the job starts and is sent to the executors,
which need no copy of it.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property

import tiktoken

#: Contractions, words, numbers and other runs, each with the space before it.
PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class Tokenizer:
    """Encodes texts; without a path, with byte_bpe_50k.tiktoken in ``TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @property
    def id_type(self) -> str:
        """The smallest NumPy type that holds every token id."""
        return "<u2" if max(self.ranks.values()) < 1 << 16 else "<u4"

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)

    def decode(self, tokens: list[int]) -> str:
        return self.encoding.decode_bytes(tokens).decode()

"""Token ids of whole texts, in tasks."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path

import tiktoken

#: How byte-level BPE cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: That pattern always cuts before a single space between two other characters,
#: so what stands between such spaces can be encoded once and looked up again.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
TOUCHING_SPACES = re.compile(r"\s | \s|^ | $")

END_OF_TEXT = "<|endoftext|>"

#: Stretches whose ids a worker keeps (some 80 MB); others are encoded each time.
KEPT_STRETCHES = 400_000


class Stretches(dict):
    """The ids of stretches that follow a single space, filled as they are asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, stretch: str) -> bytes:
        ids = self.encode(" " + stretch)
        if len(self) < KEPT_STRETCHES:
            self[stretch] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids; ``path`` names a file of base64 tokens and ranks."""

    def __init__(self, path: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.as_bytes = [i.to_bytes(4, "little") for i in range(len(ranks))]
        self.after_space = Stretches(self._encode)

    def _encode(self, text: str) -> bytes:
        as_bytes = self.as_bytes
        return b"".join([as_bytes[i] for i in self.bpe.encode_ordinary(text)])

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; the end-of-text mark inside it is one id."""
        if END_OF_TEXT in text:
            return len(self.as_bytes).to_bytes(4, "little").join(map(self.encode, text.split(END_OF_TEXT)))
        split = SINGLE_SPACE.split(text) if TOUCHING_SPACES.search(text) else text.split(" ")
        return self._encode(split[0]) + b"".join(map(self.after_space.__getitem__, split[1:]))


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder; it outlives a task."""
    return TextEncoder(path)

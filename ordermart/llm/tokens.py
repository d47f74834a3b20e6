"""Token ids of whole texts."""

from __future__ import annotations

import json
from functools import cache

import tiktoken

#: Splits text before the merges of a byte-level vocabulary apply. Runs of one kind are taken
#: whole, as nothing after them could make them shorter, so the search never steps back.
_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_characters() -> dict[str, int]:
    """Characters by which a byte-level vocabulary file writes bytes: printable ones are themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes as the vocabulary file (JSON of the tokenizers library, byte-level merges) prescribes.

    Each text is encoded in one go. Looking up words that were encoded before costs more than
    encoding them, the more so where most words are rare."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        of = _byte_characters()
        ranks = {bytes(of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        return [self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() for text in texts]


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)

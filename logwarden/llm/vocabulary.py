"""Byte-level BPE vocabulary files in the tokenizers library's JSON format."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

#: How byte-level BPE cuts a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_file() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Vocabulary:
    ids: dict[bytes, int]
    merges: dict[tuple[bytes, bytes], int]
    special: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: printable Latin-1 as itself, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Token bytes, ranked merges and special tokens of one file; read once per process."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = _byte_letters()
    raw = lambda token: bytes(letters[c] for c in token)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
    return Vocabulary(
        {raw(t): i for t, i in stored["model"]["vocab"].items() if t not in special},
        {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)},
        special,
    )

"""Ids of texts by a byte-level BPE tokenizer file, quickly for corpora that repeat their words."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import tiktoken

from ledgerlens.llm.byte_pairs import SPLIT_PATTERN

#: Stretches of text whose ids a worker remembers.
_KEPT = 300_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Pieces and ids of a byte-level BPE tokenizer file, special tokens left out.

    Ids must follow the order of the merges, so that they also serve as ranks.
    """
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    letters = byte_letters()
    joined = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if joined != sorted(joined):
        raise ValueError("the tokenizer's ids do not follow its merges")
    special = special_tokens(tokenizer_json).values()
    return {bytes(map(letters.__getitem__, piece)): i for piece, i in model["vocab"].items() if i not in special}


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    """Strings and ids of the file's special tokens."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}


class TextEncoder:
    """Ids of a text, with a memory for repeated stretches.

    A byte-level tokenizer never joins letters over a single space, so a text can be
    encoded from one such space to the next.  Strings of ``special`` tokens get
    their own id; without it they are ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.coder = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.special = special or {}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if special else None
        self.known: dict[str, bytes] = {}

    def encode_apart(self, stretches: list[str]) -> list[bytes]:
        """Ids of each stretch with a space before it, as 32-bit integers.

        The stretches are encoded as one text, whose ids are cut where they begin.
        None may hold a space, or begin or end with white space.
        """
        text = " " + " ".join(stretches)
        ids = np.array(self.coder.encode_ordinary(text), "<u4")
        begins = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
        places = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), begins, side="right")).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(places, [*places[1:], len(raw)])]

    def encode_whole(self, text: str) -> np.ndarray:
        """Ids of one text, without the memory."""
        parts = self.marks.split(text) if self.marks else [text]
        return np.array([i for part in parts for i in ([self.special[part]] if part in self.special else self.coder.encode_ordinary(part))], "<u4")

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.known) >= _KEPT:
            self.known.clear()
        cut = [t.split(" ") for t in texts]
        new = set().union(*cut).difference(self.known)
        odd = {s for s in new if not s or s[0].isspace() or s[-1].isspace()}
        if len(new) > len(odd):
            plain = list(new - odd)
            self.known.update(zip(plain, self.encode_apart(plain)))
        for text, (first, *rest) in zip(texts, cut):
            if first and not first[-1].isspace() and (not odd or odd.isdisjoint(rest)) and not (self.marks and self.marks.search(text)):
                head = np.array(self.coder.encode_ordinary(first), "<u4").tobytes()
                yield np.frombuffer(head + b"".join(map(self.known.__getitem__, rest)), "<u4")
            else:
                yield self.encode_whole(text)


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())

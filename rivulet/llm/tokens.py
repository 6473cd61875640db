"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken

# How this family of vocabularies cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The look-ahead above takes room for each blank of a run, which a run of a million
# exceeds; runs from this length on are cut out first.
LONG_BLANKS = 10_000
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"  # what \s stands for there
_LONG_RUN = re.compile(f"(?<!{BLANK}){BLANK}{{{LONG_BLANKS},}}+")


def _bytes_by_letter() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Printable characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Token ids of texts, equal to those of the ``tokenizers`` file it is built from.

    The merging is left to ``tiktoken``, which takes a fifth of the time on
    words that the vocabulary does not hold whole. A special token's string in
    a text becomes that token's id.
    """

    def __init__(self, vocabulary: str) -> None:
        parsed = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens", []) if t.get("special")}
        letters = _bytes_by_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.merges = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> array:
        """The ids as unsigned 32-bit numbers."""
        ids = array("I")
        done = 0
        if len(text) >= LONG_BLANKS:
            for run in _LONG_RUN.finditer(text):
                # The last blank before a word belongs to what follows it.
                end = run.end() if run.end() == len(text) else run.end() - 1
                ids.extend(self.merges.encode(text[done : run.start()], allowed_special="all"))
                ids.extend(self.blanks.encode(text[run.start() : end]))
                done = end
        ids.extend(self.merges.encode(text[done:], allowed_special="all"))
        return ids


@lru_cache(1)
def encoder(vocabulary: str) -> BytePairEncoder:
    """The encoder of a vocabulary file's content, shared by the tasks of one worker process."""
    return BytePairEncoder(vocabulary)

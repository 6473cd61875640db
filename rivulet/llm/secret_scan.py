"""Secrets in text: known forms, and encoded keys confirmed by their structure.

Patterns alone cannot tell an encoded key from any other long string. Base64
and hexadecimal candidates are therefore decoded, and reported only where the
bytes parse: a signed token needs a JSON header that names its algorithm, a
key in DER needs nested lengths that add up, an SSH key needs its
length-prefixed type.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "token", "der", "ssh")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
# First characters that base64 gives a JSON object, a DER sequence and the two SSH encodings.
TOKEN_START, DER_START, SSH_STARTS = "eyJ", "M", ("AAAA", "b3BlbnNzaC1rZXktdjE")
TOKEN_PART = re.compile(r"[A-Za-z0-9_-]++")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
# A line of a key may follow a line break that is written as an escape, as in JSON.
BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-I]|AAAA|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{20,}")
NEXT_LINE = re.compile(r"(?:[\x20\t\r\n]|\\+[nrt])+([A-Za-z0-9+/]+)")
WRAPPED_LINE = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*([A-Za-z0-9+/]+)")
PADDING = re.compile(r"={0,2}")


class Span(NamedTuple):
    """A finding: code points from ``start`` up to ``end``."""

    kind: str
    start: int
    end: int


def signed_token(text: str) -> bool:
    """Whether the part before the first dot is a JSON object naming a signature algorithm."""
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _der_value(data: bytes, at: int, end: int) -> tuple[int, int] | None:
    """Bounds of the value of the element at ``at``, or None if its length does not fit."""
    if at + 2 > end:
        return None
    length, start = data[at + 1], at + 2
    if length > 0x80:
        count = length & 0x7F
        if count > 4 or start + count > end:
            return None
        length, start = int.from_bytes(data[start : start + count], "big"), start + count
    elif length == 0x80:
        return None
    return (start, start + length) if start + length <= end else None


def der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence of at least two elements that fill it exactly,

    among them an integer, bit string, octet string or sequence, as in the usual key encodings.
    """
    outer = _der_value(data, 0, len(data)) if data[:1] == b"\x30" else None
    if not outer or outer[1] != len(data):
        return False
    at, tags = outer[0], []
    while at < outer[1]:
        inner = _der_value(data, at, outer[1])
        if not inner:
            return False
        tags.append(data[at])
        at = inner[1]
    return len(tags) > 1 and tags[0] in (0x02, 0x30) and all(t in (0x02, 0x03, 0x04, 0x05, 0x30, 0xA0, 0xA1) for t in tags)


def ssh_key(data: bytes) -> bool:
    """Whether the bytes start with a length-prefixed key type, or with the magic of a private key file."""
    size = int.from_bytes(data[:4], "big")
    known = (b"ssh-", b"ecdsa-", b"sk-")
    return data.startswith(b"openssh-key-v1\x00") or (4 < size < 64 < len(data) and data[4:].startswith(known))


def _encoded_kind(data: bytes) -> str | None:
    return "der" if der_key(data) else "ssh" if ssh_key(data) else None


def _hex_key(run: re.Match[str]) -> list[Span]:
    kind = _encoded_kind(bytes.fromhex(run[0][: len(run[0]) // 2 * 2]))
    return [Span(kind, *run.span())] if kind else []


def _decoded(body: str) -> bytes:
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return b""


class Lines:
    """Runs of base64 characters with nothing but blanks and line breaks between them.

    They are looked up once for all keys that may start at one of them.
    """

    def __init__(self, text: str, first: re.Match[str]) -> None:
        self.starts, self.ends, self.before = [first.start()], [first.end()], [0, len(first[0])]
        while more := NEXT_LINE.match(text, self.ends[-1]):
            self.starts.append(more.start(1))
            self.ends.append(more.end())
            self.before.append(self.before[-1] + len(more[1]))

    def place(self, start: int) -> int | None:
        """Which of the runs starts there."""
        at = bisect_left(self.starts, start)
        return at if at < len(self.starts) and self.starts[at] == start else None

    def last(self, place: int, chars: int) -> int | None:
        """The run that ends just ``chars`` characters, blanks left out, after the start of another."""
        total = self.before[place] + chars
        at = bisect_left(self.before, total)
        return at - 1 if at < len(self.before) and self.before[at] == total else None


def _signed_tokens(text: str) -> Iterator[Span]:
    """Signed tokens, looked for once in each run of token characters."""
    at = text.find(TOKEN_START)
    while at >= 0:
        token = TOKEN.match(text, at)
        if token and signed_token(token[0]):
            yield Span("token", *token.span())
        at = text.find(TOKEN_START, (token or TOKEN_PART.match(text, at)).end())


def _base64_keys(text: str) -> Iterator[Span]:
    """Keys in base64, from left to right."""
    at, lines = 0, None
    while first := BASE64.search(text, at):
        at = first.end()
        head = _decoded(first[0][:20])  # 15 bytes: enough for a length, a key type or the magic
        if head[:1] == b"\x30":
            chars = _der_chars(head)
            if not chars or chars > len(text) - first.start():
                continue
            if lines is None or lines.place(first.start()) is None:
                lines = Lines(text, first)
            key = _der_lines(text, lines, lines.place(first.start()), chars)
        else:
            key = _ssh_lines(text, first) if ssh_key(head + bytes(64)) else None
        if key:
            yield key
            at = key.end


def _der_chars(head: bytes) -> int | None:
    """Base64 characters of the key in DER that starts with these bytes, or None if they start none."""
    count = head[1] & 0x7F if head[1] > 0x80 else 0
    if count > 4 or head[2 + count] not in (0x02, 0x30):
        return None
    size = 2 + count + (int.from_bytes(head[2 : 2 + count], "big") if count else head[1])
    return -(-size * 4 // 3)


def _der_lines(text: str, lines: Lines, place: int, chars: int) -> Span | None:
    """The key in DER on the lines from ``place`` on; as it states its length, it must end where a line does."""
    last = lines.last(place, chars)
    if last is None:
        return None
    places = range(place, last + 1)
    if not der_key(_decoded("".join(text[lines.starts[i] : lines.ends[i]] for i in places))):
        return None
    return Span("der", lines.starts[place], PADDING.match(text, lines.ends[last]).end())


def _ssh_lines(text: str, first: re.Match[str]) -> Span | None:
    """The SSH key that starts with the line ``first``: it goes on while lines are as wide; the last may be shorter."""
    lines = [first[0]]
    ends = [first.end()]
    while len(lines[-1]) == len(first[0]) and (more := WRAPPED_LINE.match(text, ends[-1])) and len(more[1]) <= len(first[0]):
        lines.append(more[1])
        ends.append(more.end())
    # The last line may be a word of the prose that follows.
    for count in dict.fromkeys((len(lines), max(len(lines) - 1, 1))):
        if ssh_key(_decoded("".join(lines[:count]))):
            return Span("ssh", first.start(), PADDING.match(text, ends[count - 1]).end())
    return None


def find_secrets(text: str) -> list[Span]:
    """All findings, by start and then in the order of KINDS.

    Findings of one kind do not overlap; those of different kinds may.
    """
    found: list[Span] = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    for m in ANY_HEX.finditer(text):
        whole = _hex_key(m)
        found += whole or [key for part in HEX.finditer(text, *m.span()) for key in _hex_key(part)]
    if TOKEN_START in text:
        found += _signed_tokens(text)
    if DER_START in text or any(start in text for start in SSH_STARTS):
        found += _base64_keys(text)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[s._asdict() for s in find_secrets(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "spans"])


def scan_secrets(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of each document: ``id`` and ``spans``, an array of (kind, start, end) in order.

    Whole texts are searched in one pass without a shuffle. A null or clean
    text has an empty array. One row comes back per input row, repeated and
    null ids included; other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(_scan, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind string, start long, end long>>")

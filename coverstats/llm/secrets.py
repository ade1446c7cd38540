"""Find and mask credentials in texts.

One pass of an Aho-Corasick automaton over a text finds the keywords that any credential
starts with. Only there is a regular expression tried, anchored at the keyword. Access tokens
that carry a checksum are kept only if it is right. Long hexadecimal runs have no keyword, so
they are found by their characters alone.

Kinds, in the order in which spans at the same place are listed:

- ``assign``: a name such as ``password`` or ``api_key``, then ``:`` or ``=`` and a value of 8
  or more characters;
- ``access``: a cloud access key id, ``AKIA`` and capitals or digits, 16 or more characters;
- ``hex``: 32 or more lower-case hexadecimal digits;
- ``token``: an access token of a code host or package registry with a valid checksum.

Matches of a kind do not overlap and are taken from left to right; a match that is too short
is dropped, and the search goes on behind it. Spans are in characters, the end exclusive.
Null and empty texts hold no secrets; a null text stays null when masked.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from coverstats.llm.arrays import add_columns

KINDS = ("assign", "access", "hex", "token")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
TOKEN_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", NAMES), ("access", ("akia",)), ("token", TOKEN_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62, as six digits."""
    left, digits = zlib.crc32(body.encode()), ""
    while left:
        left, digit = divmod(left, 62)
        digits = _DIGITS[digit] + digits
    return digits.rjust(6, "0") == check


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """The secrets of one text as (kind, start, end), by start and then by kind."""
    # Lower-casing the bytes changes A-Z only, so positions stay as they are.
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    found = [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    passed = dict.fromkeys(KINDS, 0)
    for start, kind in sorted((end - size + 1, kind) for end, (kind, size) in _keywords().iter(lower)):
        if start < passed[kind]:
            continue
        if kind == "assign":
            match = _ASSIGN.match(lower, start)
            valid = match and len(match[1]) >= 8
        elif kind == "access":
            match = _ACCESS.match(text, start)
            valid = match and len(match[0]) >= 16
        else:
            match = _TOKEN.match(text, start)
            valid = match and checksum_holds(match[1], match[2])
        if match:
            passed[kind] = match.end()
        if valid:
            found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each run of overlapping spans replaced by one ``[secret]``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) for each row."""

    def kernel(column: pa.Array) -> dict[str, pa.Array]:
        spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t)] if t else [] for t in column.to_pylist()]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return {"secrets": pa.array(spans, pa.list_(kind))}

    return add_columns(docs, kernel, "secrets array<struct<kind:string,start:bigint,end:bigint>>", text)


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the secrets in each text by ``[secret]``; texts without any stay as they are."""

    def kernel(column: pa.Array) -> dict[str, pa.Array]:
        return {text: pa.array([mask(t, find_secrets(t)) if t else t for t in column.to_pylist()], pa.string())}

    return add_columns(docs, kernel, f"`{text}` string", text).select(docs.columns)

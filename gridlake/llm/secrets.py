"""Secret scan: known formats, and strings whose characters are too evenly spread to be words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW_CHARS = 20
#: Character classes, narrowest first, with the entropy in bits that a window of 20 characters needs to be suspicious.
#: For letters, long words of one case reach 3.82 bits; 32 random letters of both cases reach 3.92 in 19 of 20 cases.
CLASSES = ((re.compile(r"[0-9]+"), math.inf), (re.compile(r"[0-9a-fA-F]+"), 3.0), (re.compile(r"[A-Za-z/_=-]+"), 3.9),
           (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7))
#: Words of up to 19 letters: one in a single case, then any with a capital first.
_WORDS = r"([a-z]{1,19}|[A-Z]{1,19})?([A-Z][a-z]{2,18})*"
#: Strings that look random but are no secrets: UUIDs, paths, and names joined by signs or capitals.
ALLOWED = tuple(map(re.compile, (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", rf"({_WORDS}[/_=-])*{_WORDS}")))
#: Documented keys say within their characters that they are examples. A word of its own beside a key doesn't.
_EXAMPLE = re.compile(r"[^/_=-]*(?:EXAMPLE|example|sample|dummy)[^/_=-]*")
_PLAIN = re.compile(_WORDS)

_LOG = [0.0, *(n * math.log2(n) for n in range(1, WINDOW_CHARS + 1))]


def random_stretches(text: str, threshold: float) -> list[tuple[int, int]]:
    """Merged ranges of all windows of 20 characters whose Shannon entropy reaches ``threshold``.

    A window's entropy is log2(20) less the mean of n * log2(n) over its character counts n, so moving it by one
    character changes two terms.
    """
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char], total = n + 1, total + _LOG[n + 1] - _LOG[n]
        begin = i + 1 - WINDOW_CHARS
        if begin < 0:
            continue
        if math.log2(WINDOW_CHARS) - total / WINDOW_CHARS >= threshold:
            if found and begin <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((begin, i + 1))
        n = counts[text[begin]]
        counts[text[begin]], total = n - 1, total + _LOG[n - 1] - _LOG[n]
    return found


def _outside(covered: list[tuple[int, int]], begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of the range from begin to end that no range of ``covered``, sorted, holds."""
    for start, stop in covered:
        if start >= end:
            break
        if begin < start:
            yield begin, start
        begin = max(begin, stop)
    if begin < end:
        yield begin, end


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points: those of known formats, then others of high entropy."""
    lowered = text.lower()
    known = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6] if any(
        word in lowered for word in ("passw", "secret", "token", "api")) else []
    known += [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    known += [("hex", *m.span()) for m in _HEX.finditer(text)]
    covered = sorted((start, end) for _, start, end in known)
    for m in _CANDIDATE.finditer(text):
        for begin, end in _outside(covered, *m.span()):
            string = text[begin:end]
            if len(string) < WINDOW_CHARS or any(p.fullmatch(string) for p in ALLOWED):
                continue
            threshold = next(bits for kind, bits in CLASSES if kind.fullmatch(string))
            examples = [m.span() for m in _EXAMPLE.finditer(string) if not _PLAIN.fullmatch(m[0])]
            known += [("entropy", begin + a, begin + b) for a, b in random_stretches(string, threshold)
                      if not any(start < b and a < end for start, end in examples)]
    return sorted(known, key=lambda span: (span[1], (*KINDS, "entropy").index(span[0])))


def scan_secrets(docs: DataFrame, text_col: str = "text", *, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with secrets: an array of (kind, start, end), by start, in code points with the end exclusive.

    Kinds: assign (a value of six or more characters given to a password, secret, token or API key), access
    (cloud access keys), hex (24 or more hexadecimal digits) and entropy (other strings with stretches of high
    entropy for their class of characters, unless on the allow-list). Matches of one kind don't overlap; kinds
    may. Null and empty texts have none. ``keep`` names the columns to return, by default all; secrets replaces
    a column of that name.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    kind = "array<struct<kind:string,start:long,end:long>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text or "")]
                     for text in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, spans)], [*kept, "secrets"])

    schema = docs.select(*kept).withColumn("secrets", F.lit(None).cast(kind)).schema
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(scan, schema)

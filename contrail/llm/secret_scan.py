"""Find secrets in texts, also where encodings hide them.

A worklist holds the layers of a text: the text itself, then what its URL escapes, Unicode
escapes, base64 runs and compressed base64 runs unwrap to, then what those unwrap to, until
nothing new appears. A layer that occurs again is not scanned again: what was found in it is reported
for each of its places. Every layer knows where its characters come from in the one around it, so a
secret found in any of them is reported as a span of the text.
"""

from __future__ import annotations

import re
import zlib
from base64 import b64decode
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.shared import read

# Kinds in the order in which they are listed at one position.
KINDS = ("assign", "access", "hex")
NAMES = ("passw", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
# A base64 run with the lines that go on with it.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*")
LINE = re.compile(r"[A-Za-z0-9+/_-]+")
SEPARATOR = re.compile(r"[/_-]")
MIN_RUN = 16
BINARY = re.compile(rb"[\x00-\x08\x0e-\x1f\x7f]")
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
# A compressed layer is read in windows of this many characters or more. Each begins with the last OVERLAP
# characters of the one before, or with all of the run of encoded text or of a value that it ends in.
WINDOW = 4_000_000
OVERLAP = 4096
OPEN = re.compile(r"[A-Za-z0-9+/_.=%\\-]+(?:\r?\n[\x20\t]*[A-Za-z0-9+/_.=%\\-]+)*\r?\n?[\x20\t]*")

SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("layer", "integer")

Span = tuple[int, int]
# A text, and the span of the layer around it that a span of the text comes from.
Layer = tuple[str, Callable[[int, int], Span]]


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets that stand in the text as it is."""
    if "=" in text or ":" in text:
        low = text.lower()
        if any(name in low for name in NAMES):
            yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def unescaped(text: str) -> Iterator[Layer]:
    """The text with its URL and Unicode escapes resolved, if it has any."""
    if "%" not in text and "\\u" not in text:
        return
    parts, starts, sources, at, size = [], [], [], 0, 0
    for m in ESCAPES.finditer(text):
        run = m[0]
        if run[0] == "%":
            new = bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
        else:
            new = b"".join(bytes.fromhex(x) for x in run.split("\\u")[1:]).decode("utf-16-be", "replace")
        for piece, source, plain in ((text[at:m.start()], (at, m.start()), True), (new, m.span(), False)):
            if piece:
                parts.append(piece)
                starts.append(size)
                sources.append((*source, plain))
                size += len(piece)
        at = m.end()
    if not parts:
        return
    parts.append(text[at:])
    starts.append(size)
    sources.append((at, len(text), True))

    def outer(start: int, end: int) -> Span:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        a = sources[i][0] + (start - starts[i]) * sources[i][2]
        b = sources[j][0] + end - starts[j] if sources[j][2] else sources[j][1]
        return a, b

    yield "".join(parts), outer


def unfinished(text: str) -> int:
    """Where the run begins that reaches the end of the text, or the end if none does."""
    last = None
    for last in OPEN.finditer(text):
        pass
    return last.start() if last and last.end() == len(text) else len(text)


def inflated(data: bytes) -> Iterator[str]:
    """A compressed stream as overlapping windows of text; a damaged one as far as it goes.

    Windows grow with the run that they carry on, so a run is read a few times at most.
    """
    stream, tail = zlib.decompressobj(47), ""
    try:
        while data and not stream.eof:
            new = stream.decompress(data, max(WINDOW, len(tail))).decode("latin-1")
            data = stream.unconsumed_tail
            if new:
                text = tail + new
                yield text
                tail = text[max(0, min(unfinished(text), len(text) - OVERLAP)):] if data else ""
    except zlib.error:
        return


def readable(data: bytes) -> int:
    """How many bytes from the start are text, or belong to a compressed stream."""
    if data.startswith(COMPRESSED):
        stream, rest, some = zlib.decompressobj(47), data, False
        try:
            while rest and not stream.eof:
                some = bool(stream.decompress(rest, WINDOW)) or some
                rest = stream.unconsumed_tail
        except zlib.error:
            return len(data) if some else 0
        return len(data) - len(stream.unused_data)
    binary = BINARY.search(data)
    size = binary.start() if binary else len(data)
    try:
        data[:size].decode("utf-8")
    except UnicodeDecodeError as error:
        return error.start
    return size


def payload(run: str, start: int) -> bytes:
    """What the base64 from ``start`` on holds, as far as it is readable."""
    size = 64
    while True:
        part = run[start:start + size]
        part = part[:len(part) - (len(part) % 4 == 1)]
        data = b64decode(part.translate({45: "+", 95: "/"}) + "=" * (-len(part) % 4))
        good = readable(data)
        # A character that the part cuts in two is no end yet.
        if good < len(data) - 3 or start + size >= len(run):
            return data[:good]
        size *= 2


def decoded(text: str) -> Iterator[Layer]:
    """What the base64 runs of a text hold, where that is text or a compressed stream.

    Runs on successive lines are read one by one and as one run. As a path or a prefix may stand
    before the base64, it may also start after any ``/``, ``_`` or ``-``.
    """
    for m in BASE64.finditer(text):
        lines = [x.span() for x in LINE.finditer(text, *m.span())]
        for places in [[x] for x in lines if x[1] - x[0] >= MIN_RUN] + [lines] * (len(lines) > 1):
            yield from decoded_run("".join(text[a:b] for a, b in places), places)


def decoded_run(run: str, places: list[Span]) -> Iterator[Layer]:
    """The layers in one base64 run, whose lines stand at ``places``."""
    firsts = [0, *accumulate(b - a for a, b in places)][:-1]

    def outer(start: int, end: int) -> Span:
        i, j = bisect_right(firsts, start) - 1, bisect_right(firsts, end - 1) - 1
        return places[i][0] + start - firsts[i], places[j][0] + end - firsts[j]

    done = 0
    for start in sorted({*firsts, *(x.end() for x in SEPARATOR.finditer(run))}):
        if start < done or len(run) - start < MIN_RUN:
            continue
        data = payload(run, start)
        end = min(len(run), start - (-len(data) * 4 // 3))
        if end - start < MIN_RUN - 1:
            continue
        # What is readable by chance beyond the end must not hide the next start.
        done = end - MIN_RUN
        if data.startswith(COMPRESSED):
            yield from ((new, lambda a, b, span=outer(start, end): span) for new in inflated(data))
        else:
            # Four characters hold three bytes, and the layer has one character a byte.
            yield (data.decode("latin-1"),
                   lambda a, b, start=start, end=end: outer(start + a * 4 // 3, min(end, start - (-b * 4 // 3))))


def report(inner: dict[tuple, int], origin: Callable[[int, int], Span], outer: dict[tuple, int]) -> None:
    """Add the secrets of a layer to those of the layer around it."""
    for (kind, a, b), depth in inner.items():
        span = (kind, *origin(a, b))
        outer[span] = min(outer.get(span, depth + 1), depth + 1)


def secret_spans(text: str) -> list[dict]:
    """Every secret of a text once, as ``kind, start, end, layer``, by start and kind.

    ``layer`` is 0 for secrets that stand in the text itself and counts the encodings around the
    others. Positions are characters; the end is exclusive.
    """
    # What each layer holds, as spans of its own; while it is being searched, a layer inside it that
    # has the same text is a cycle and adds nothing.
    known: dict[tuple, dict[tuple, int]] = {}
    found: dict[tuple, int] = {(kind, a, b): 0 for kind, a, b in matches(text)}
    known[len(text), hash(text)] = {}
    work = [(found, chain(unescaped(text), decoded(text)), None, None)]
    while work:
        outer, layers, mark, origin = work[-1]
        layer = next(layers, None)
        if layer is None:
            work.pop()
            if work:
                known[mark] = outer
                report(outer, origin, work[-1][0])
            continue
        inner, place = layer
        mark = len(inner), hash(inner)
        if mark in known:
            report(known[mark], place, outer)
        else:
            known[mark] = {}
            work.append(({(kind, a, b): 0 for kind, a, b in matches(inner)}, chain(unescaped(inner), decoded(inner)), mark, place))
    order = sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [{"kind": k, "start": a, "end": b, "layer": found[k, a, b]} for k, a, b in order]


@F.pandas_udf(T.ArrayType(SPAN))
def secrets_in(texts: pd.Series) -> pd.Series:
    return pd.Series([secret_spans(t) if t else [] for t in texts], dtype=object)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a checksum of the plain ones, and the spans of all.

    Null and empty texts have none; null ids and repeated rows are kept.
    """
    found = read(spark, data_dir, "documents").select("doc_id", secrets_in("text").alias("spans"))
    plain = F.filter("spans", lambda s: s["layer"] == 0)

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["layer"] > 0)).cast("long").alias("n_hidden"))

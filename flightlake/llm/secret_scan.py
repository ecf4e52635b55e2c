"""Secrets in texts and in what texts encode: a worklist unwraps URL, Unicode, base64 and compressed layers.

Every layer is scanned by the same patterns. Its encoded parts are decoded and join the worklist as layers of their
own, until nothing new appears; a layer seen before is not opened again, which also ends cycles. A find in an inner
layer is mapped to the span of every outermost encoded part that leads to it. What unpacks to a very long text is read
chunk by chunk, so memory stays bounded however much a part unpacks to.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
RUN = re.compile(r"\S+")
URL = re.compile(r"%[0-9A-Fa-f]{2}")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|[^\s\\])+")
#: 19 characters before the padding encode the shortest find, a five-letter name with a value of eight characters.
SHORTEST = 19
BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}")
#: Base64 characters that go on over line ends.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)+={0,2}")
SEPARATOR = re.compile(r"[+/_-]")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
#: Bytes that are unpacked at once, and what two chunks share if no blank is near.
CHUNK, SHARED = 16_000_000, 100_000
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets that stand openly in `text`, leftmost and non-overlapping per kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _packed(head: bytes) -> bool:
    """Whether data begins like a gzip or zlib stream that can be read."""
    if head[:2] != b"\x1f\x8b" and not (head[:1] == b"\x78" and len(head) > 2 and (head[0] * 256 + head[1]) % 31 == 0):
        return False
    try:
        return bool(zlib.decompressobj(47).decompress(head, 1))
    except zlib.error:
        return False


def _inflated(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The unpacked content of a compressed stream, as far as it can be read."""
    unpack = zlib.decompressobj(47)
    try:
        for data in chunks:
            while data:
                yield unpack.decompress(data, CHUNK)
                data = unpack.unconsumed_tail
    except zlib.error:
        return


def _unpacked(raw: bytes) -> Iterator[bytes]:
    """`raw` out of all its compressed layers; one that holds itself is left when it comes round."""
    chunks, seen = iter([raw]), set()
    while True:
        head = next(chunks, b"")
        name = hashlib.sha256(head).digest()
        if name in seen or not _packed(head):
            return chain([head], chunks)
        seen.add(name)
        chunks = _inflated(chain([head], chunks))
        start = list(islice(chunks, 2))
        # a layer that fits one chunk needs no stream of its own, so layers can be as many as they like
        chunks = iter(start) if len(start) < 2 else chain(start, chunks)


def _texts(raw: bytes) -> Iterator[str]:
    """Data as text, unpacked if compressed: one text, or several for what is longer than a chunk; none for other data."""
    decoder, text = codecs.getincrementaldecoder("utf-8")(), ""
    for data in _unpacked(raw):
        try:
            new = decoder.decode(data)
        except UnicodeDecodeError:
            return
        if CONTROL.search(new):
            return
        if text:
            yield text
            # the next chunk begins with the last word of this one, or with its last characters if there is no blank
            cut = max(text.rfind(" "), text.rfind("\n"))
            text = text[max(cut, len(text) - SHARED) :]
        text += new
    if not decoder.getstate()[0]:
        yield text


def _decoded(part: str) -> bytes | None:
    part = part.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(part + "=" * (-len(part) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _unwrapped(part: str) -> Iterator[str]:
    """The texts that `part` encodes in base64."""
    raw = _decoded(part)
    return iter(()) if raw is None else _texts(raw)


def _likely(part: str) -> bool:
    """Whether the first characters of base64 decode to text or to a compressed stream."""
    head = _decoded(part[:16]) or b""
    return head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" or not (CONTROL.search(text := head.decode("utf-8", "ignore")) or len(text.encode()) < len(head) - 3)


def _base64_parts(text: str) -> Iterator[tuple[int, int, str]]:
    """Encoded parts within a line. If a whole run is none, it may begin after a separator, as in a path or an address."""
    for m in BASE64.finditer(text):
        found = False
        for plain in _unwrapped(m[0]):
            found = True
            yield m.start(), m.end(), plain
        if found:
            continue
        for cut in SEPARATOR.finditer(text, m.start(), m.end() - SHORTEST):
            if _likely(text[cut.end() : cut.end() + 16]):
                for plain in _unwrapped(text[cut.end() : m.end()]):
                    found = True
                    yield cut.end(), m.end(), plain
            if found:
                break


def _wrapped_parts(lines: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Encoded parts of more than one line: lines of equal width, with or without the line before and the line after.

    The line before may begin behind other text, and the last line is mostly shorter. Either may also be a plain word.
    """
    first = 0
    while first < len(lines):
        last = first
        while last + 1 < len(lines) and len(lines[last + 1][2]) == len(lines[first][2]):
            last += 1
        for a, b in ((first - 1, last + 1), (first, last + 1), (first - 1, last), (first, last)):
            if 0 <= a < b < len(lines):
                part = "".join(line[2] for line in lines[a : b + 1])
                found = False
                for plain in _unwrapped(part) if len(part.rstrip("=")) >= SHORTEST else ():
                    found = True
                    yield lines[a][0], lines[b][1], plain
                if found:
                    break
        first = last + 1


def encoded_parts(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, decoded text) of each part of `text` that reads as an encoding of other text."""
    if URL.search(text):
        for m in RUN.finditer(text):
            if URL.search(m[0]):
                yield m.start(), m.end(), unquote_to_bytes(m[0]).decode("utf-8", "replace")
    if "\\u" in text:
        for m in UNICODE.finditer(text):
            if "\\u" in m[0]:
                plain = re.sub(r"\\u([0-9A-Fa-f]{4})", lambda u: chr(int(u[1], 16)), m[0])
                yield m.start(), m.end(), plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    yield from _base64_parts(text)
    if "\n" in text:
        for m in WRAPPED.finditer(text):
            yield from _wrapped_parts([(line.start(), line.end(), line[0]) for line in LINE.finditer(text, m.start(), m.end())])


def _name(layer: str) -> bytes:
    return hashlib.sha256(layer.encode("utf-8", "replace")).digest()


def _open(layer: str, opened: dict[bytes, tuple[set[str], set[bytes]]]) -> bytes:
    """Scan `layer` and all layers below it; `opened` keeps each one's own kinds and the names of the next layers."""

    def scanned(one: str, name: bytes) -> tuple[bytes, Iterator[tuple[int, int, str]]]:
        opened[name] = {f"encoded-{kind}" for _, _, kind in find(one)}, set()
        return name, encoded_parts(one)

    first = _name(layer)
    work = [] if first in opened else [scanned(layer, first)]
    while work:  # one text for each layer that is being read
        name, parts = work[-1]
        part = next(parts, None)
        if part is None:
            work.pop()
            continue
        inner = _name(part[2])
        opened[name][1].add(inner)
        if inner not in opened:
            work.append(scanned(part[2], inner))
    return first


def _kinds(name: bytes, opened: dict[bytes, tuple[set[str], set[bytes]]]) -> set[str]:
    """Kinds of the finds in a layer and in all that it leads to."""
    kinds, seen, work = set(), {name}, [name]
    while work:
        own, deeper = opened[work.pop()]
        kinds |= own
        work += deeper - seen
        seen |= deeper
    return kinds


def scan(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The open finds of `text`, and those of its decoded layers with the span of each outermost encoded part."""
    opened = {_name(text): (set(), set())}
    inner = {(start, end, kind) for start, end, layer in encoded_parts(text) for kind in _kinds(_open(layer, opened), opened)}
    return find(text), sorted(inner)


def _joined(spans: list[tuple[int, int, str]]) -> str:
    rank = {kind: k for k, kind in enumerate(KINDS)}
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], rank.get(s[2], 9), s[2], s[1])))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0), batch.column(1)):
            base, inner = scan(text.as_py() or "")
            count = [sum(s[2] == kind for s in base) for kind in KINDS]
            rows.append((doc.as_py(), *count, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + inner)))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)


def secret_spans(documents: DataFrame) -> DataFrame:
    """One row per text: doc_id, finds per kind, a digest of the open finds, and the spans of all finds.

    Spans read kind:start:end in code points, the end exclusive, in order of their start. Finds in decoded layers
    have the kinds encoded-assign, encoded-access and encoded-hex. In base64 of several lines, a find that one line
    holds by itself is given with the span of that line and with that of all lines. Null texts read as empty. Repeated rows give repeated results, an empty table none,
    and columns other than doc_id and text are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scanned, SCHEMA)

"""Credential detection in texts, including under arbitrarily nested encodings.

A worklist holds the layers left to scan, starting with the original text. Each layer produces more
by unescaping the spans around URL, Unicode, HTML and backslash escapes, decoding base64 and UTF-16
runs, and decompressing compressed streams. This repeats until no new layers appear. Each layer can
map a span back to its parent layer, so every finding is reported with its offsets in the original
text.
"""

import base64
import bz2
import lzma
import re
import sys
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from html.entities import html5
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from aeromargin.llm.common.batches import sanitize_text, with_computed_columns

# Secret kind -> (regex, capture group holding the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Encoded data that exceeds the decoding limits. Reported as a finding since it may hide a secret.
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)
MAX_DECODED_SIZE = 1 << 26

_RULES = [
    (kind, re.compile(pattern), *rest) for kind, (pattern, *rest) in PATTERNS.items()
]
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(rf"{_BASE64_CHAR}{{16,}}")
_BASE64_LINES = re.compile(
    rf"(?:{_BASE64_CHAR}{{16,}}+\r?\n[ \t]*+(?={_BASE64_CHAR}))++{_BASE64_CHAR}+"
)
# No secret or encoding spans the space between two plain words, so it is safe to split there.
_PLAIN_WORD = r"""[^ %\\&+:="'\x00\xe2\xef\u200b-\u200d\ufeff！-～]++"""
_SAFE_BOUNDARY = re.compile(rf" {_PLAIN_WORD} (?={_PLAIN_WORD} )")
_MIN_SPAN_LENGTH = 512
_NON_WHITESPACE = re.compile(r"\S+")
_UTF16 = re.compile(r"(?:[\t-~]\x00){7,}[\t-~]?")
_ESCAPE = re.compile(
    r"""(?=[%\\&+\xe2\xef\u200b-\u200d\ufeff！-～]) (?:
        (?:%|\\x) (?P<byte>[0-9A-Fa-f]{2})
      | (?:%u|\\u|\\U0000) (?P<unit>[0-9A-Fa-f]{4})
      | \\u\{ (?P<point>[0-9A-Fa-f]{1,5}) \}
      | \\ (?P<quoted>["'/\\nrt])
      | & (?P<name>amp|apos|bsol|colon|equals|lowbar|num|percnt|period|plus|quot|semi|sol) ;
      | &\#[xX] (?P<entity>[0-9A-Fa-f]{1,5}) ;
      | &\# (?P<decimal>[0-9]{1,6}) ;
      # A web form writes a space as a plus. Beside an escaped = or : that cannot be base64.
      | (?P<spaces>(?<!\+)\++(?=%3[AaDd]) | (?<=%3[AaDd])\++)
      # The bytes of the wide and invisible characters, as a binary layer holds them.
      | (?P<utf8>\xe2\x80[\x8b-\x8d] | \xef[\xbb-\xbd][\x80-\xbf])
      | (?P<wide>[！-～])
      | (?P<invisible>[\u200b-\u200d\ufeff])
    )""",
    re.VERBOSE,
)
_FULL_WIDTH_SHIFT = 0xFF01 - ord("!")
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
# Magic bytes for each compression format.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS + 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=1 << 27),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# Small input chunks cap each call's output at a few megabytes, even for zstd, which takes no limit.
_FEED_BYTES = 64
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, encoding: string>>"
)


class Finding(NamedTuple):
    """A secret's kind, code point offsets (end exclusive) and encodings (outermost first)."""

    kind: str
    start: int
    end: int
    encoding: str


@dataclass(frozen=True, eq=False)
class _Origin:
    """Lineage of a decoded layer: its encoding and the span mapping to its parent layer."""

    encoding: str
    locate: Callable[[int, int], tuple[int, int]]
    above: "_Origin | None"


def scan_secrets(
    documents: DataFrame,
    text: str = "text",
    max_decoded: int | None = MAX_DECODED_SIZE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start``, ``end`` and ``encoding``.

    Findings are sorted by start, then in ``KINDS`` order. ``encoding`` is empty for a plaintext
    secret, otherwise a path such as ``escapes/base64/gzip``. An assignment's span covers only the
    value to be masked; with ``whole_matches`` it starts at the key name, such as ``token``.

    ``max_decoded`` guards against decompression bombs; ``None`` disables the limit. Each text's
    layers have a size budget of ``max_decoded + 32 * len(text)`` characters, and total reads and
    writes are capped at eight times that. Once a budget is exceeded, content already decoded is
    still scanned, and every encoded span not fully checked is reported in full as ``opaque``, so
    masking never leaves a secret behind.
    """

    def scan_batch(texts: pa.Array) -> dict:
        texts = texts.to_pylist()
        return {
            "secrets": [find_secrets(doc, max_decoded, whole_matches) for doc in texts]
        }

    return with_computed_columns(
        documents, [sanitize_text(text)], _FINDINGS_SCHEMA, scan_batch
    )


def redact_secrets(
    documents: DataFrame,
    text: str = "text",
    mask: str = "[SECRET]",
    max_decoded: int | None = MAX_DECODED_SIZE,
) -> DataFrame:
    """Add ``secrets`` as in ``scan_secrets``, and ``redacted``, the text with findings masked.

    Overlapping findings are replaced by a single mask.
    """

    def redact_batch(texts: pa.Array) -> dict:
        texts = texts.to_pylist()
        secrets = [find_secrets(doc, max_decoded) for doc in texts]
        redacted = [
            _mask_findings(doc, findings, mask) for doc, findings in zip(texts, secrets)
        ]
        return {"secrets": secrets, "redacted": redacted}

    return with_computed_columns(
        documents,
        [sanitize_text(text)],
        f"{_FINDINGS_SCHEMA}, redacted string",
        redact_batch,
    )


def find_secrets(
    text: str, max_decoded: int | None = MAX_DECODED_SIZE, whole_matches: bool = False
) -> list[Finding]:
    """Scan a single text and its decoded layers, and return the deduplicated findings."""
    worklist = deque([(text, None)])
    seen = set()
    findings = []
    size_budget = (
        sys.maxsize - 1 if max_decoded is None else max_decoded + 32 * len(text)
    )
    # Cap total work too: overlapping or repeated streams add no layer but take quadratic time.
    work_budget = 8 * size_budget
    while worklist:
        layer, origin = worklist.popleft()
        for kind, pattern, group, min_length in _RULES:
            matches = (
                match
                for match in pattern.finditer(layer)
                if len(match[group]) >= min_length
            )
            spans = (match.span(0 if whole_matches else group) for match in matches)
            findings += [_map_to_source(kind, *span, origin) for span in spans]
        for encoding, decoded, map_span, encoded_span in _decode_nested_layers(
            layer, origin, lambda: size_budget
        ):
            work_budget -= len(decoded) + encoded_span[1] - encoded_span[0]
            if work_budget < 0:
                findings.append(_map_to_source(OPAQUE, 0, len(layer), origin))
                break
            source = _map_to_source(OPAQUE, *encoded_span, origin)
            # The same content and source span means a cycle or another path to a visited layer.
            dedup_key = (
                source.start,
                source.end,
                xxh3_128_digest(decoded.encode(errors="replace")),
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(decoded) > size_budget:
                # Keep half the budget so a decompression bomb cannot block the rest of the scan.
                size_budget //= 2
                findings.append(source)
            elif encoding != "escapes":
                size_budget -= len(decoded)
            worklist.append((decoded, _Origin(encoding, map_span, origin)))
    return _deduplicate_findings(findings)


def _decode_nested_layers(
    layer: str, origin: _Origin | None, get_size_budget: Callable[[], int]
) -> Iterator[tuple]:
    """Yield (encoding, content, span mapping, encoded span) for each direct child of ``layer``."""
    yield from _iter_unescaped_spans(layer)
    multiline_end = 0
    for run in _BASE64.finditer(layer):
        yield from _base64_layers([run])
        if run.start() >= multiline_end and (
            lines := _BASE64_LINES.match(layer, run.start())
        ):
            multiline_end = lines.end()
            yield from _base64_layers(
                list(_NON_WHITESPACE.finditer(layer, *lines.span()))
            )
    if "\x00" in layer:
        for run in _UTF16.finditer(layer):
            yield "utf16", run[0][::2], partial(_utf16_span, run.start()), run.span()
    if not origin:
        return
    # Binary data only occurs in decoded layers, where it is stored as one character per byte.
    data = memoryview(layer.encode("latin-1", "replace"))
    if origin.encoding == "base64" and (
        decoded := _inflate_raw(data, get_size_budget() + 1)
    ):
        yield "deflate", decoded.decode("latin-1"), lambda *_, end=len(data): (
            0,
            end,
        ), (0, len(data))
    for header in _COMPRESSION_MAGIC.finditer(layer):
        decoded, compressed_size = _inflate(
            header.lastgroup, data[header.start() :], get_size_budget() + 1
        )
        encoded_span = header.start(), header.start() + compressed_size
        yield header.lastgroup, decoded.decode(
            "latin-1"
        ), lambda *_, span=encoded_span: span, encoded_span


def _inflate(form: str, data: memoryview, most: int) -> tuple[bytes, int]:
    """Decompress up to ``most`` bytes, stopping at the first error.

    Return the output and the number of input bytes the stream may span.
    """
    decompressor = _DECOMPRESSORS[form]()
    content = bytearray()
    limit_args = () if form == "zstd" else (most,)
    for start in range(0, len(data), _FEED_BYTES):
        chunk = data[start : start + _FEED_BYTES]
        try:
            content += decompressor.decompress(chunk, *limit_args)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            return bytes(content), start + len(chunk)
        if decompressor.eof:
            return bytes(content[:most]), start + len(chunk) - len(
                decompressor.unused_data
            )
        if len(content) >= most:
            break
    return bytes(content[:most]), len(data)


def _inflate_raw(data: memoryview, most: int) -> bytes:
    """Decompress up to ``most`` bytes of raw deflate. It has no header, so must span all ``data``."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        content = decompressor.decompress(data, most)
    except zlib.error:
        return b""
    return (
        content
        if len(content) == most or decompressor.eof and not decompressor.unused_data
        else b""
    )


def _iter_unescaped_spans(layer: str) -> Iterator[tuple]:
    """Unescape only the spans around escapes, so nesting cost is independent of document size."""
    span_start = end = 0
    while escape := _ESCAPE.search(layer, end):
        while end <= escape.start():
            boundary = _SAFE_BOUNDARY.search(layer, end + _MIN_SPAN_LENGTH)
            span_start = end
            end = boundary.end() if boundary else len(layer)
        decoded, map_span = _unescape(layer, span_start, end)
        if end < len(layer) and _COMPRESSION_MAGIC.search(decoded):
            # A compressed stream may contain plain words, and its end is unknown until decompressed.
            end = len(layer)
            decoded, map_span = _unescape(layer, span_start, end)
        yield "escapes", decoded, map_span, (span_start, end)


def _unescape(layer: str, span_start: int, end: int) -> tuple[str, Callable]:
    """Decode one level of escapes and return the text and its span mapping.

    The text is built from alternating literal and decoded parts.
    """
    parts, source_offsets, decoded_offsets = [], [span_start], [0]
    for escape in _ESCAPE.finditer(layer, span_start, end):
        for part in (layer[source_offsets[-1] : escape.start()], _resolved(escape)):
            parts.append(part)
            decoded_offsets.append(decoded_offsets[-1] + len(part))
        source_offsets += escape.span()

    def map_position(position: int) -> tuple[int, int]:
        part_idx = bisect_right(decoded_offsets, position) - 1
        start = source_offsets[part_idx] + position - decoded_offsets[part_idx]
        return start, source_offsets[part_idx + 1] if part_idx % 2 else start + 1

    def map_span(start: int, stop: int) -> tuple[int, int]:
        return map_position(start)[0], map_position(stop - 1)[1]

    return "".join(parts) + layer[source_offsets[-1] : end], map_span


def _resolved(escape: re.Match) -> str:
    form = escape.lastgroup
    if form == "invisible":
        return ""
    if form == "spaces":
        return " "
    if form == "quoted":
        return _CONTROLS.get(escape[form], escape[form])
    if form == "name":
        return html5[f"{escape[form]};"]
    if form == "utf8":
        return escape[form].encode("latin-1").decode()
    if form == "wide":
        return chr(ord(escape[form]) - _FULL_WIDTH_SHIFT)
    return chr(int(escape[form], 10 if form == "decimal" else 16))


def _base64_layers(lines: list[re.Match]) -> Iterator[tuple]:
    """Yield the candidate decodings of a single-line or multiline base64 run."""
    encoded = "".join(line[0] for line in lines)
    line_starts = [line.start() for line in lines]
    encoded_offsets = list(accumulate((len(line[0]) for line in lines), initial=0))

    def map_position(position: int) -> int:
        line_idx = bisect_right(encoded_offsets, position) - 1
        return line_starts[line_idx] + position - encoded_offsets[line_idx]

    def map_span(alignment: int, start: int, end: int) -> tuple[int, int]:
        return (
            map_position(alignment + start * 4 // 3),
            map_position(alignment - (-end * 4 // 3) - 1) + 1,
        )

    # Unrelated leading characters can misalign a run, so try all four alignments.
    for alignment in range(min(4, len(encoded) - 15)):
        end = len(encoded) - ((len(encoded) - alignment) % 4 == 1)
        decoded = base64.urlsafe_b64decode(encoded[alignment:end] + "==").decode(
            "latin-1"
        )
        yield "base64", decoded, partial(map_span, alignment), (
            line_starts[0],
            lines[-1].end(),
        )


def _utf16_span(run_start: int, start: int, end: int) -> tuple[int, int]:
    return run_start + 2 * start, run_start + 2 * end - 1


def _map_to_source(kind: str, start: int, end: int, origin: _Origin | None) -> Finding:
    encodings = []
    while origin:
        start, end = origin.locate(start, end)
        encodings.append(origin.encoding)
        origin = origin.above
    return Finding(kind, start, end, "/".join(reversed(encodings)))


def _deduplicate_findings(findings: list[Finding]) -> list[Finding]:
    """Drop decoded findings contained in another finding of the same kind, and sort the rest."""
    deduplicated = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
        if not finding.encoding or finding.end > max_end_by_kind[finding.kind]:
            deduplicated.append(finding)
            max_end_by_kind[finding.kind] = max(
                max_end_by_kind[finding.kind], finding.end
            )
    return sorted(
        set(deduplicated), key=lambda f: (f.start, KINDS.index(f.kind), f.end)
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]

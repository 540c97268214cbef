"""Tests for secret scanning through nested encodings. All credentials are fake test data."""

import base64
import bz2
import gzip
import hashlib
import html
import json
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus, unquote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromargin.llm import secret_scan
from aeromargin.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import column_values, documents, generate_text

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef" * 2

ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "entities": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "base64 lines": base64.encodebytes,
    "narrow base64": lambda data: b"\r\n  ".join(
        re.findall(b".{1,40}", base64.b64encode(data))
    ),
    "base64 in a url": lambda data: quote(base64.b64encode(data), safe="").encode(),
    "gzip": lambda data: base64.urlsafe_b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: quote(zlib.compress(data)).encode(),
    "deflate": lambda data: base64.b64encode(
        zlib.compress(data, wbits=-zlib.MAX_WBITS)
    ),
    "utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16")),
    "utf-16 big-endian": lambda data: base64.b64encode(
        data.decode().encode("utf-16-be")
    ),
    "base64 lines in json": lambda data: json.dumps(
        base64.encodebytes(data).decode()
    ).encode(),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}


def find_secret_spans(text: str, **options) -> list[tuple[str, str]]:
    return [
        (hit.kind, text[hit.start : hit.end]) for hit in find_secrets(text, **options)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é😀 API_key\' : "abc.def"', [("assign", "abc.def")]),
        ("token=short token=abcde", []),
        ("token=token=abcdef", [("assign", "token=abcdef")]),
        ("token:token :abcdef", []),
        ("to\u212aen=abcdef token\t=abcdef", []),
        (f"secret={ACCESS_KEY}", [("assign", ACCESS_KEY), ("access", ACCESS_KEY)]),
        (f"{ACCESS_KEY[:-1]} x{HEX_KEY[:24]}x {HEX_KEY[:23]}", [("hex", HEX_KEY[:24])]),
    ],
)
def test_detects_plaintext_secrets(text, expected):
    assert find_secret_spans(text) == expected


@settings(max_examples=150)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=3))
def test_secret_in_nested_encodings_is_detected_and_removed_by_redaction(layers):
    encoded = f"the key is {ACCESS_KEY}, keep it".encode()
    for layer in layers:
        encoded = ENCODERS[layer](encoded)
    text = f"é😀 before ({encoded.decode()}) after"
    hits = [hit for hit in find_secrets(text) if hit.kind == "access"]
    assert hits and all(
        hit.encoding and hit.start >= len("é😀 before (") for hit in hits
    )
    redacted = text[: hits[0].start] + " " + text[max(hit.end for hit in hits) :]
    assert redacted.endswith(") after") and "access" not in dict(
        find_secret_spans(redacted)
    )


def test_spans_map_to_exact_source_offsets():
    assert find_secret_spans("x?token%253Dab%2563def&y") == [("assign", "ab%2563def")]
    assert find_secret_spans("ｔｏｋｅｎ=abc\u200bdef!") == [("assign", "abc\u200bdef")]
    encoded = base64.b64encode(b"token=abcdef and more").decode()
    assert find_secrets(f"/path{encoded}") == [("assign", 13, 21, "base64")]


@given(
    st.lists(
        st.sampled_from([json.dumps, html.escape, quote_plus]), min_size=1, max_size=4
    )
)
def test_detects_value_in_escaped_assignment(layers):
    text = '{"password" : "madeup.value"}'
    for layer in layers:
        text = layer(text)
    assert ("assign", "madeup.value") in find_secret_spans(text)


def test_detects_unicode_obfuscation_inside_other_encodings():
    assert find_secret_spans(quote("ｔｏｋ\u200ben=abcdef")) == [("assign", "abcdef")]
    assert find_secret_spans(r"token\u{3d}abc\u{64}ef") == [("assign", r"abc\u{64}ef")]
    quoted_utf16 = quote("token=abcdef!".encode("utf-16-le"))
    assert find_secret_spans(quoted_utf16) == [("assign", "%00".join("abcdef"))]


def test_no_false_positives_on_encoded_random_bytes():
    rng = random.Random(0)
    sizes = [1 << 20, *(rng.randrange(12, 40) for _ in range(5000))]
    assert (
        find_secret_spans(
            b" ".join(base64.b64encode(rng.randbytes(n)) for n in sizes).decode()
        )
        == []
    )


def test_overlapping_streams_are_reported_as_opaque_with_bounded_reads(monkeypatch):
    inflate, read_sizes = secret_scan._inflate, []

    def inflate_spy(*args):
        content, size = inflate(*args)
        read_sizes.append(size)
        return content, size

    monkeypatch.setattr(secret_scan, "_inflate", inflate_spy)
    # Synthetic gzip headers, each with an unterminated file name spanning all later headers.
    payload = base64.b64encode(gzip.compress(b"\x1f\x8b\x08\x08" * 5000)).decode()
    spans = find_secret_spans(f"{payload} token=abcdef", max_decoded=10**5)
    assert [kind for kind, _ in spans] == ["opaque", "assign"] and sum(
        read_sizes
    ) < 10**6


def test_nested_encodings_have_no_depth_limit():
    deepest = find_secrets(f"token%{'25' * 300}3Dabcdef")[-1]
    assert deepest == ("assign", 608, 614, "/".join(["escapes"] * 301))


@pytest.mark.parametrize(
    "filler", ["", generate_text(0, 75_000), "#" * 100_000], ids=len
)
def test_detects_deeply_encoded_secret_regardless_of_text_length(filler):
    encoded = "password=madeup.value"
    for _ in range(81):
        encoded = quote(encoded)
    # Repeated percent-encoding produces a run of digits that also matches the hex pattern.
    expected = [("hex", f"{'25' * 80}3"), ("assign", "madeup.value")]
    assert find_secret_spans(f"{filler} {encoded} {filler}") == expected


def test_opaque_span_covers_content_beyond_decode_limit():
    text = f"{generate_text(0, 500)} token%{'25' * 800}3Dabcdef {generate_text(1, 500)}"
    opaque = dict(find_secret_spans(text, max_decoded=0))["opaque"]
    assert "token%" in opaque and "abcdef" in opaque and len(opaque) < len(text) - 5000
    assert find_secret_spans(text, max_decoded=None)[1:] == [("assign", "abcdef")]


def test_large_stream_is_scanned_to_end_or_decode_limit():
    compressed = gzip.compress(
        b"token=abcdef " + b"made up " * 2_250_000 + ACCESS_KEY.encode()
    )
    text = base64.b64encode(compressed).decode()
    assert list(dict(find_secret_spans(text))) == ["assign", "access"]
    assert list(dict(find_secret_spans(text, max_decoded=10**5))) == [
        "assign",
        "opaque",
    ]


def reference_findings(text: str) -> list[tuple]:
    hits = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            secret_scan.PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(hits)]


def find_kinds_recursively(text: str) -> set[str]:
    """Find secret kinds by naively decoding URL escapes and base64 in the full text at each level."""
    decoded = [unquote(text, "latin-1")]
    for run in re.findall("[A-Za-z0-9+/_-]{16,}", text):
        alignments = (run[offset:] for offset in range(4) if len(run) - offset >= 16)
        trimmed = (chars[: len(chars) - (len(chars) % 4 == 1)] for chars in alignments)
        decoded += [
            base64.urlsafe_b64decode(chars + "==").decode("latin-1")
            for chars in trimmed
        ]
    nested_kinds = (find_kinds_recursively(layer) for layer in decoded if layer != text)
    return {kind for kind, _, _ in reference_findings(text)}.union(*nested_kinds)


FRAGMENTS = [
    "token",
    " ",
    " ",
    "a b",
    "=",
    "%3D",
    "%20",
    "%25",
    "3D",
    "'",
    "abcdef",
    ACCESS_KEY[:12],
]
NESTED_ENCODED_TEXTS = st.recursive(
    st.sampled_from([*FRAGMENTS, "token %3D abcdef", HEX_KEY[:13]]),
    lambda inner: st.lists(inner, max_size=12).map("".join)
    | inner.map(quote)
    | inner.map(lambda text: base64.urlsafe_b64encode(text.encode()).decode()),
)


@settings(max_examples=400)
@given(st.lists(NESTED_ENCODED_TEXTS, min_size=3).map("".join), st.integers(0, 40))
def test_windowed_scan_matches_full_text_decoding(nested, shift):
    text = "a " * (256 - shift) + nested
    assert set(dict(find_secret_spans(text))) == find_kinds_recursively(text)


def test_scan_terminates_when_stream_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan, "_inflate", lambda codec, data, limit: (bytes(data), len(data))
    )
    text = base64.b64encode(b"\x1f\x8b\x08 token=abcdef").decode()
    assert {kind for kind, _ in find_secret_spans(text)} == {"assign"}


def test_decompression_bomb_is_reported_without_hiding_adjacent_secret():
    bomb = base64.b64encode(bz2.compress(b" " * 10**7)).decode()
    encoded_key = base64.b64encode(gzip.compress(ACCESS_KEY.encode())).decode()
    spans = find_secret_spans(f"{bomb} {encoded_key}", max_decoded=10**4)
    assert [kind for kind, _ in spans] == ["opaque", "access"]


def test_overlapping_findings_share_one_mask(spark):
    texts = [
        f'a token="{HEX_KEY}" b {ACCESS_KEY}',
        "x " * 200_000 + HEX_KEY,
        None,
        "clean",
    ]
    redacted = column_values(
        redact_secrets(documents(spark, texts), mask="#"), "redacted"
    )
    assert redacted == ['a token="#" b #', "x " * 200_000 + "#", "", "clean"]

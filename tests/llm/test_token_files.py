"""Tests for token files against the tokenizers library and a standard Zstandard decoder."""

import io
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.errors import PythonException

from aeromargin.errors import DataQualityError
from aeromargin.llm.common.seekable import FrameReader, FrameWriter
from aeromargin.llm.token_files import PackingConfig, TokenFiles, write_token_files
from tests.comparison import assert_same_rows
from tests.llm.corpus import table

TOKEN_IDS_SCHEMA = "doc_id long, token_ids array<int>"
SPACES = "".join(filter(str.isspace, map(chr, range(0x3001)))) + "᠎​"
FRAGMENTS = [*SPACES, *"aZé©ᠮ日1.,;:!?'-", "  ", "'s", "'ll", "ab", "<|endoftext|>"]


def seekable(*contents: bytes) -> bytes:
    writer = FrameWriter(stream := io.BytesIO(), level=3)
    for content in contents:
        writer.append(content)
    writer.finish(b"label")
    return stream.getvalue()


def test_file_conforms_to_zstd_seekable_format():
    contents = [b"one" * 50, b"", b"three"]
    data, offset = seekable(*contents), 0
    assert struct.unpack("<IBI", data[-9:]) == (4, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", data[-65:-57]) == (0x184D2A5E, 57)
    entries = struct.iter_unpack("<III", data[-57:-9])
    for content, (compressed_size, raw_size, checksum) in zip(contents, entries):
        assert zstandard.decompress(data[offset : offset + compressed_size]) == content
        assert (raw_size, checksum) == (
            len(content),
            xxhash.xxh64(content).intdigest() % 2**32,
        )
        offset += compressed_size


def test_bit_flips_and_truncation_never_return_corrupt_content():
    contents = [b"first document", b"second"]
    intact = seekable(*contents)
    # Simulate corruption by flipping one bit at each byte offset.
    flipped = [
        intact[:i] + bytes([intact[i] ^ 1]) + intact[i + 1 :]
        for i in range(len(intact))
    ]
    rejected_count = 0
    for data in [*flipped, *(intact[:length] for length in range(len(intact)))]:
        try:
            reader = FrameReader(io.BytesIO(data), "file")
            assert [reader.label, reader.frame(0), reader.frame(1)] == [
                b"label",
                *contents,
            ]
        except DataQualityError:
            rejected_count += 1
    # The reader ignores the two skippable frame headers and the label's length and checksum.
    assert rejected_count == 2 * len(intact) - 3 * 8


def test_pretokenized_rows_with_nulls_ties_and_duplicates_are_written_in_order(spark):
    rows = [
        (5, [70_000, 1]),
        (None, [3]),
        (5, [4]),
        (-1, None),
        (None, []),
        *[(7, [9])] * 30,
    ]
    actual = write_token_files(
        table(spark, TOKEN_IDS_SCHEMA, rows).repartition(4), end_id=0
    ).read()
    assert_same_rows(
        actual.drop("start", "n_tokens"),
        [(doc_id, [*(ids or []), 0]) for doc_id, ids in rows],
    )
    ordered = actual.toArrow().sort_by("start").to_pydict()
    assert ordered["doc_id"] == [None, None, -1, 5, 5, *[7] * 30]
    assert ordered["start"] == list(accumulate(ordered["n_tokens"][:-1], initial=0))


def test_reads_only_requested_frames_and_files(spark, tmp_path):
    tokens_df = table(spark, TOKEN_IDS_SCHEMA, [(i, [1000 + i] * 2) for i in range(40)])
    write_token_files(tokens_df, str(tmp_path), packing=PackingConfig(file_documents=8))
    first, *_, last = sorted(tmp_path.glob("*.zst"))
    # Simulate corruption: alter one token ID in the third document and empty the last file.
    first.write_bytes(
        first.read_bytes().replace(struct.pack("<I", 1002), struct.pack("<I", 7), 1)
    )
    last.write_bytes(b"")
    files = TokenFiles(spark, str(tmp_path))

    def read_documents(*doc_ids):
        return files.read(table(spark, "doc_id long", zip(doc_ids))).collect()

    expected = [(i, 2 * i, 2, [1000 + i] * 2) for i in (1, 3, 12)]
    assert_same_rows(read_documents(3, 1, 12, 12, None, 99), expected)
    with pytest.raises(PythonException, match="damaged in its frame 2"):
        read_documents(2)

"""Tests for importing dump files. All input lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import bz2
import gzip
import io
import json
import random
from functools import partial
from unittest.mock import patch

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tests.support import rows, session_settings, write_files
from threadlens.cli import main
from threadlens.filesystem import Folder
from threadlens.plans.dumps import TableImport, import_dumps, skipped_files
from threadlens.sources import text_lines
from threadlens.sources.archive import Archive
from threadlens.sources.file_tree import FileTree
from threadlens.sources.text_lines import read_numbered_lines
from threadlens.sources.zstd_frames import frame_ranges, open_frames

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("stopped_before", ["_import", "part"])
def test_imports_each_file_exactly_once_after_crash(spark, tmp_path, stopped_before):
    def failing_rename(
        folder: Folder, old_name: str, new_name: str, original_rename=Folder.rename
    ) -> None:
        if new_name.startswith(stopped_before):
            raise OSError("staged crash")
        original_rename(folder, old_name, new_name)

    initial_files = {
        "posts/a.jsonl": '{"id": "007", "title": "", "score": "3"}\n\n{"id": "x"\r\n{"title": "no id"}\n',
        "posts/_unfinished": '{"id": "early"}',
        "notes.txt": '{"id": "stray"}',
    }
    dumps_dir = write_files(tmp_path / "dumps", initial_files)
    archive = Archive(spark, str(tmp_path / "archive"))
    import_dumps(archive, dumps_dir)
    before = rows(
        archive.table("raw_posts"), "row_no", "listing", "id", "title", "score"
    )
    assert [row[1:] for row in before] == [("latest", "007", "", 3)] and rows(
        archive.comments()
    ) == []

    write_files(
        tmp_path / "dumps",
        {"comments/2024/c.jsonl": '{"id": "c", "body": "é\\n", "created_utc": 1.5}'},
    )
    (tmp_path / "dumps/posts/b.jsonl.gz").write_bytes(
        gzip.compress(b'{"id": "007", "listing": "hot"}\n' * 2)
    )
    with patch.object(Folder, "rename", failing_rename), pytest.raises(
        OSError, match="staged crash"
    ):
        import_dumps(archive, dumps_dir)
    assert archive.table("raw_posts").count() == 1

    for _ in range(2):
        main(["import", "--archive", archive.folder, "--dumps", dumps_dir], spark)
        after = sorted(
            rows(
                archive.table("raw_posts"), "row_no", "listing", "id", "title", "score"
            )
        )
        assert (
            after[:1] == before
            and [row[1] for row in after[1:]] == ["hot"] * 2
            and after[1][0] < after[2][0]
        )
    assert rows(archive.comments(), "id", "body", "created_utc") == [("c", "é\n", 1.5)]
    assert rows(TableImport(archive, "raw_posts").quarantine.read()) == [
        ("posts/a.jsonl", 3, "malformed", '{"id": "x"'),
        ("posts/a.jsonl", 4, "no_id", '{"title": "no id"}'),
    ]
    skipped = rows(skipped_files(archive), "path", "reason")
    assert skipped == [("notes.txt", "no_table"), ("posts/_unfinished", "unfinished")]


def in_frames(content: bytes, length: int) -> bytes:
    return b"".join(
        zstandard.compress(content[offset : offset + length])
        for offset in range(0, len(content), length)
    )


def with_longest_window(content: bytes) -> bytes:
    """Compress into one zstd frame with the maximum window size. The content size is omitted, as with piped input."""
    params = zstandard.ZstdCompressionParameters(window_log=31, write_checksum=True)
    stream = zstandard.ZstdCompressor(compression_params=params).compressobj()
    return stream.compress(content) + stream.flush()


def make_edge_case_dump(seed: int) -> bytes:
    rng = random.Random(seed)
    edge_case_lines = [
        b"",
        b" \t",
        "\u2003".encode(),
        b'{"id": "cut',
        b"{}",
        b"\xff\xe2\x82 a\rb",
        b'{"id": "x", "title": "\xc3"}',
    ]

    def make_line(index: int) -> bytes:
        record = {
            "id": f"{seed}-{index}",
            "title": "é🙂\u2028" * rng.choice([0, 3, 3, 300]),
        }
        text = rng.choice(
            [json.dumps(record, ensure_ascii=False).encode()] * 14 + edge_case_lines
        )
        return text + rng.choice([b"\n", b"\r\n"])

    return (
        b'\xef\xbb\xbf{"id": "first"}\n'
        + b"".join(map(make_line, range(80)))
        + b'{"id": "unended"}'
    )


def test_archive_and_quarantine_are_independent_of_split_size(spark, tmp_path):
    dumps_dir = tmp_path / "in [put]+%20"
    names = ["a.jsonl", "_old/b é+%41.jsonl", "c{1,2}*.jsonl", "x=1/d", "12:00.jsonl"]
    for seed, name in enumerate(names):
        (dumps_dir / "posts" / name).parent.mkdir(parents=True, exist_ok=True)
        (dumps_dir / "posts" / name).write_bytes(make_edge_case_dump(seed))
    (dumps_dir / "posts/b.jsonl.gz").write_bytes(gzip.compress(make_edge_case_dump(9)))
    (dumps_dir / "posts/e.jsonl.gz").write_bytes(
        gzip.compress(make_edge_case_dump(10), compresslevel=0)
    )
    (dumps_dir / "posts/f.jsonl.zst").write_bytes(
        in_frames(make_edge_case_dump(11), 101)
    )

    def run_import(split_size: str) -> tuple[list, list]:
        archive = Archive(spark, str(tmp_path / split_size))
        with session_settings(spark, {SPLIT_SETTING: split_size}):
            import_dumps(archive, str(dumps_dir))
        return sorted(rows(archive.table("raw_posts"))), rows(
            TableImport(archive, "raw_posts").quarantine.read()
        )

    posts, quarantine = run_import("1500")
    assert (
        (posts, quarantine) == run_import("1g")
        and len(posts) > 300
        and len(quarantine) > 30
    )
    assert [post[2] for post in posts if "-" not in post[2] and post[2] != "x"] == [
        "first",
        "unended",
    ] * 8


ENCODERS_BY_FILENAME = {
    "large.jsonl": bytes,
    "large.jsonl.bz2": partial(bz2.compress, compresslevel=1),
    "large.jsonl.gz": gzip.compress,
    "frames.jsonl.zst": partial(in_frames, length=30_000),
    "window.jsonl.zst": with_longest_window,
}


@pytest.mark.parametrize("name", ENCODERS_BY_FILENAME)
def test_large_file_is_read_exactly_once_across_tasks(spark, tmp_path, name):
    rng = random.Random(0)
    lines = [rng.randbytes(100).hex() for _ in range(5000)]
    content = "\n".join(lines).encode()
    (tmp_path / name).write_bytes(ENCODERS_BY_FILENAME[name](content))
    with session_settings(spark, {SPLIT_SETTING: "100k"}):
        tree = FileTree(spark, str(tmp_path))
        lines_df = read_numbered_lines(
            tree,
            tree.files,
            lambda df: df.selectExpr("*", "spark_partition_id() AS task"),
        )
    assert sorted(rows(lines_df, "line_no", "line")) == list(enumerate(lines, 1))
    assert (
        max(count for _, count in rows(lines_df.groupBy("task").count()))
        < len(lines) / 3
    )


@pytest.mark.parametrize("name", ["large.jsonl.gz", "frames.jsonl.zst"])
@pytest.mark.parametrize("kind", ["binary", "string"])
def test_worker_memory_is_bounded_with_long_lines(spark, tmp_path, name, kind):
    def track_buffered_bytes(content, _):
        buffered_bytes = 0

        class Line(bytes if kind == "binary" else str):
            def __del__(self):
                nonlocal buffered_bytes
                buffered_bytes -= len(self)

        for line in content:
            buffered_bytes += len(line)
            yield Line(line if kind == "binary" else line.decode()), buffered_bytes

    rng = random.Random(0)
    lines = [f"{rng.randbytes(10_000).hex()}\n" for _ in range(800)]
    (tmp_path / name).write_bytes(ENCODERS_BY_FILENAME[name]("".join(lines).encode()))
    tree = FileTree(spark, str(tmp_path))
    lines_df = tree.read(tree.files, track_buffered_bytes, f"line {kind}, held bigint")
    texts, buffer_sizes = zip(*rows(lines_df.selectExpr("string(line)", "held")))
    assert list(texts) == sorted(lines)
    assert max(buffer_sizes) < 4 << 20


@pytest.mark.parametrize(
    ("name", "copies"), [("large.jsonl", 1), ("large.jsonl.gz", 2)]
)
def test_scratch_copies_stay_close_to_gzip_size(spark, tmp_path, name, copies):
    rng = random.Random(0)
    dumps_dir = tmp_path / "dumps"
    scratch_dir = tmp_path / "shared"
    content = "\n".join(rng.randbytes(200).hex() for _ in range(5000)).encode()
    dumps_dir.mkdir()
    (dumps_dir / name).write_bytes(ENCODERS_BY_FILENAME[name](content))
    with patch("threadlens.scratch.shared_root", return_value=str(scratch_dir)):
        tree = FileTree(spark, str(dumps_dir), split_bytes=500_000)
        assert read_numbered_lines(tree, tree.files, lambda df: df).count() == 5000
    bytes_written = sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet"))
    assert 0 < bytes_written < 1.25 * copies * len(gzip.compress(content))


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\n", b"b" * 9000]), max_size=5), min_size=1
    ),
    st.integers(1, 80),
)
def test_frame_ranges_yield_each_line_once_for_any_split_size(frames, split_bytes):
    texts = [b"".join(frame) for frame in frames]
    skippable_frame = bytes.fromhex("5e2a4d18 02000000 0a0a")
    compressors = [
        zstandard.ZstdCompressor(
            write_checksum=use_checksum, write_content_size=not use_checksum
        )
        for use_checksum in (False, True)
    ]
    compressed = b"".join(
        compressors[i % 2].compress(text) + skippable_frame * (i % 3)
        for i, text in enumerate(texts)
    )
    lines = []
    for first_byte, end_byte in frame_ranges(io.BytesIO(compressed), split_bytes):
        start_line = len(lines)
        frame_range = {"first_byte": first_byte, "end_byte": end_byte}
        for line_offset, block in text_lines._iter_frame_range_blocks(
            io.BytesIO(compressed), frame_range
        ):
            assert start_line + line_offset == len(lines)
            lines += block.split(b"\n")
    assert lines == b"".join(texts).splitlines()


def test_frames_are_split_evenly_and_single_frame_is_not_fully_scanned():
    content = random.Random(0).randbytes(2_000_000) + bytes(1_000_000)
    compressed = in_frames(content, 300_000)
    ranges = list(frame_ranges(io.BytesIO(compressed), 250_000))
    assert (
        len(ranges) == 7
        and b"".join(
            open_frames(io.BytesIO(compressed), *frame_range).read()
            for frame_range in ranges
        )
        == content
    )
    single_frame = io.BytesIO(zstandard.compress(content))
    assert (
        list(frame_ranges(single_frame, 50_000)) == [(0, len(single_frame.getvalue()))]
        and single_frame.tell() < 600_000
    )


@pytest.mark.parametrize("lost", [1, 5, 40])
def test_truncated_compressed_file_raises_eof_error(lost):
    truncated = in_frames(random.Random(0).randbytes(1000), 100)[:-lost]
    *_, last_range = frame_ranges(io.BytesIO(truncated), 100)
    with pytest.raises(EOFError):
        open_frames(io.BytesIO(truncated), *last_range).read()

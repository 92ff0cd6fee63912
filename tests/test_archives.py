"""Tests for reading ZIP archives. All archives, including the corrupt ones, are synthetic."""

import io
import random
import re
import zipfile
from urllib.parse import unquote

import pyarrow.parquet as pq

from halfstar.queries import ingestion
from halfstar.sources import archives, ranges
from halfstar.sources.tables import table_path
from tests.datasets import make_zip
from tests.support import make_input_df, collect_sorted_rows, settings


def make_archives_df(spark, *contents):
    return make_input_df(
        spark, "rating_archives", [(k, "x.zip", c) for k, c in enumerate(contents)]
    )


def extract_lines(spark, *contents):
    return collect_sorted_rows(
        archives.extract_member_lines(
            archives.extract_text_blocks(make_archives_df(spark, *contents))
        )
    )


def reference_unzip(archive_id, content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        paths = [
            p
            for p in archive.namelist()
            if re.search(r"(^|/)(ratings|movies)\.dat$", p)
        ]
        members = {path: archive.read(path).splitlines() for path in paths}
    except zipfile.BadZipFile:
        return []
    return [
        (archive_id, path, line_number, line.decode(errors="replace"))
        for path, lines in members.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def test_extracted_lines_match_reference_unzip(spark, medium):
    table = pq.read_table(table_path(medium, "rating_archives")).drop_columns(
        "file_name"
    )
    expected = [
        line for row in table.to_pylist() for line in reference_unzip(*row.values())
    ]
    assert collect_sorted_rows(ingestion.archive_member_lines(spark, medium)) == sorted(
        expected
    )


def test_handles_mixed_line_endings_and_invalid_utf8(spark):
    content = make_zip(
        {"ratings.dat": b"a\r\nb\rc\n\n\xe9\x0c\xe2\x80\xa8\n", "m/movies.dat": b"\n"}
    )
    assert [row[1:] for row in extract_lines(spark, content)] == [
        ("m/movies.dat", 1, ""),
        ("ratings.dat", 1, "a"),
        ("ratings.dat", 2, "b"),
        ("ratings.dat", 3, "c"),
        ("ratings.dat", 4, ""),
        ("ratings.dat", 5, "\N{REPLACEMENT CHARACTER}\x0c\N{LINE SEPARATOR}"),
    ]


def test_large_member_is_split_into_blocks_without_losing_lines(spark):
    content = make_zip(
        {"ratings.dat": "\r\n".join("é" * (k % 300) for k in range(40_000))}
    )
    assert archives.extract_text_blocks(make_archives_df(spark, content)).count() > 20
    assert extract_lines(spark, content) == reference_unzip(0, content)


def test_corrupt_later_member_rejects_entire_archive(spark):
    members = {
        "ratings.dat": "1::2::3::4",
        "movies.dat": "2::Ferry::Saga",
        "tags.dat": "1::2::wet",
    }
    valid_zip = make_zip(members, zipfile.ZIP_STORED)
    assert extract_lines(spark, valid_zip.replace(b"Ferry", b"Furry")) == []
    assert len(extract_lines(spark, valid_zip.replace(b"wet", b"dry"))) == 2


def test_audit_distinguishes_unreadable_from_incomplete(spark):
    ratings = {"a/ratings.dat": "1::2::3::4\n\nbad", "b/ratings.dat": "5::6::1::7"}
    complete_zip = make_zip({**ratings, "movies.dat": ""})
    movies_only_zip = make_zip({"movies.dat": "1\n2"})
    unrelated_zip = make_zip(
        {"Ratings.dat": "1::2::3::4", "old_ratings.dat": "", "movies.dat/": ""}
    )
    archives_df = make_archives_df(
        spark,
        complete_zip,
        movies_only_zip,
        unrelated_zip,
        complete_zip[:-9],
        b"text",
        None,
    )
    assert [
        row[2:] for row in collect_sorted_rows(archives.audit_archives(archives_df))
    ] == [
        ("ok", 4, 0, 2),
        ("incomplete", 0, 2, 0),
        ("incomplete", 0, 0, 0),
        *[("unreadable", 0, 0, 0)] * 3,
    ]


def test_large_zip_files_are_streamed_by_path(spark, tmp_path, monkeypatch):
    large_zip = make_zip(
        {"ratings.dat": "1::2::3::4\n" * 300 + "last"}, zipfile.ZIP_STORED
    )
    contents = [
        large_zip,
        large_zip.replace(b"last", b"lost"),
        make_zip({"movies.dat": "2::Ferry::Saga"}),
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"volume {i}.zip").write_bytes(content)
    monkeypatch.setattr(archives, "MAX_HELD_BYTES", 1000)
    archives_df = archives.read_archives(spark, str(tmp_path))
    assert archives_df.filter("zip_bytes IS NULL").count() == 2
    audit_rows = collect_sorted_rows(
        archives.audit_archives(archives_df), "file_name", "status", "n_rating_lines"
    )
    assert [row[1:] for row in audit_rows] == [
        ("incomplete", 301),
        ("unreadable", 0),
        ("incomplete", 0),
    ]


def corrupt_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]


def test_in_memory_and_byte_range_reads_give_same_lines_and_status(
    spark, tmp_path, remote, monkeypatch
):
    rng = random.Random(0)
    text = "\r\n".join(f"{rng.getrandbits(40)}::2::3::{k}" for k in range(6000))
    members = {
        "a/ratings.dat": text,
        "cover.jpg": rng.randbytes(400_000),
        "movies.dat": "",
    }
    members |= {f"{k}/ratings.dat": text[k : 90 * k] for k in range(40)}
    default_zip = make_zip(members)
    bzip2_zip = make_zip(members, zipfile.ZIP_BZIP2)
    many_members_zip = make_zip(
        {f"folder {k}/notes.txt": "" for k in range(2500)} | {"movies.dat": "1"}
    )
    expected = {
        "packed [1], {a}.zip": (default_zip, "ok"),
        "stored 100%.zip": (make_zip(members, zipfile.ZIP_STORED) + b"\n", "ok"),
        "bzip2.zip": (bzip2_zip, "ok"),
        "prefixed.zip": ("\ufeff".encode() + default_zip, "ok"),
        "long directory.zip": (many_members_zip, "incomplete"),
        "other members.zip": (make_zip({"tags.dat": text}), "incomplete"),
        "damaged elsewhere.zip": (corrupt_byte(default_zip, 300_000), "ok"),
        "damaged bzip2.zip": (corrupt_byte(bzip2_zip, 2000), "unreadable"),
        "damaged late.zip": (
            corrupt_byte(default_zip, default_zip.index(b"39/ratings.dat") + 99),
            "unreadable",
        ),
        "cut short.zip": (default_zip[:-30], "unreadable"),
        "half written.zip": (default_zip[:100_000] + bytes(200_000), "unreadable"),
    }
    for name, (content, _) in expected.items():
        (tmp_path / name).write_bytes(content)

    def collect_audit_and_lines():
        archives_df = archives.read_archives(spark, remote)
        lines_df = archives.extract_member_lines(
            archives.extract_text_blocks(archives_df)
        )
        return collect_sorted_rows(
            archives.audit_archives(archives_df)
        ), collect_sorted_rows(lines_df)

    in_memory_result = collect_audit_and_lines()
    for name, size in {
        "MAX_HELD_BYTES": 100,
        "TAIL_BYTES": 70_000,
        "PART_BYTES": 8000,
    }.items():
        monkeypatch.setattr(archives, name, size)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        assert collect_audit_and_lines() == in_memory_result
    assert {
        unquote(row[1]).rpartition("/")[2]: row[2] for row in in_memory_result[0]
    } == {name: status for name, (_, status) in expected.items()}


def test_reads_zip_over_default_size_limit_from_remote_storage(spark, tmp_path, remote):
    padding = random.Random(0).randbytes(archives.MAX_HELD_BYTES)
    members = {
        "ratings.dat": "1::2::3::4\n" * 9999,
        "film.mp4": padding,
        "movies.dat": "2::Ferry",
    }
    (tmp_path / "large.zip").write_bytes(make_zip(members, zipfile.ZIP_STORED))
    audit_df = archives.audit_archives(archives.read_archives(spark, remote))
    assert [row[2:] for row in collect_sorted_rows(audit_df)] == [("ok", 9999, 1, 9999)]


def test_byte_ranges_reassemble_files_with_few_separators(
    spark, tmp_path, remote, monkeypatch
):
    monkeypatch.setattr(ranges, "MAX_RUN_BYTES", 20_000)
    random_bytes = random.Random(0).randbytes(100_000)
    files = [
        random_bytes,
        "\ufeff".encode() + random_bytes + b"\n",
        b"line\r" * 9000,
        random_bytes + bytes(70_000),
    ]
    files += [b"x" * 90_000, b"\n" * (ranges.RANGE_BYTES - 1) + b"x"]
    for i, content in enumerate(files):
        (tmp_path / str(i)).write_bytes(content)
    file_sizes = {f"{remote}/{i}": len(content) for i, content in enumerate(files)}
    reassembled = dict.fromkeys(file_sizes, b"")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "60000"}):
        for uri, offset, content in collect_sorted_rows(
            ranges.read_byte_ranges(spark, file_sizes)
        ):
            assert offset == len(reassembled[uri])
            reassembled[uri] += content
    assert list(reassembled.values()) == files

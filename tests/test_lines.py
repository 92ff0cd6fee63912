"""Tests for reading and parsing text lines. The malformed lines are synthetic."""

import gzip
from functools import partial

import pytest

from halfstar.plans import ingest
from halfstar.plans.stages import publish
from halfstar.sources import lines, ranges
from tests.support import make_input_df, collect_sorted_rows, settings


def make_numbered_lines_df(spark, *texts):
    return make_input_df(
        spark,
        "rating_lines",
        [(line_id, "f", text) for line_id, text in enumerate(texts)],
    )


def test_accepts_padding_and_leading_zeros(spark):
    parsed_df = lines.parse_rating_lines(
        make_numbered_lines_df(spark, " 007 :: 5000000001:: 04.50 ::0 ")
    )
    assert collect_sorted_rows(parsed_df) == [(0, "f", 7, 5_000_000_001, 4.5, 0)]


def test_reject_reason_is_first_failed_validation(spark):
    expected = {
        "  ": "blank",
        "\t": "field_count",
        "x::2::3::4::5": "field_count",
        "-1::x::3::4": "user_id",
        "1:::2::3::4": "item_id",
        "1::2::3.50000000000000000001::x": "rating",
        "1::2::3::12345678901": "ts",
    }
    lines_df = make_numbered_lines_df(spark, *expected)
    assert (
        dict(collect_sorted_rows(lines.reject_rating_lines(lines_df), "line", "reason"))
        == expected
    )
    assert lines.parse_rating_lines(lines_df).isEmpty()


def test_deduplicates_movies_keeping_all_fields_of_last_line(spark):
    lines_df = make_numbered_lines_df(
        spark, "1::Old (1990)::Saga", "01", '2::Tide: "Two", The::a::b', "two::x::y"
    )
    assert collect_sorted_rows(lines.parse_movie_lines(lines_df)) == [
        (1, "", "", 1),
        (2, 'Tide: "Two", The', "a::b", 2),
    ]
    assert collect_sorted_rows(
        lines.reject_movie_lines(lines_df), "line_id", "reason"
    ) == [(3, "item_id")]


def test_text_export_load_is_partitioned_by_year_and_idempotent(spark, tmp_path):
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a.dat").write_text(
        "1::1::4::1577836799\n1::1::4::1577836799\nbad\n"
    )
    (tmp_path / "in" / "more" / "b.dat").write_text(
        "2::9::1::1577836799\n2::2::5::1577836800"
    )
    movie_lines_df = make_numbered_lines_df(
        spark, "1::Ferry (1999)::Saga", "2::Undated::Saga"
    )
    load = partial(
        ingest.load_text_export,
        lines.read_lines(spark, str(tmp_path / "in")),
        movie_lines_df,
    )
    publish(spark, str(tmp_path / "out"), load)
    version = publish(spark, str(tmp_path / "out"), load)
    assert collect_sorted_rows(ingest.yearly_totals(version)) == [
        (2019, 3, 2, 2, 1, 1, 3.0),
        (2020, 1, 1, 1, 0, 1, 5.0),
    ]
    assert (tmp_path / "out" / version.name / "ratings" / "rating_year=2020").is_dir()
    [(file_name, line)] = collect_sorted_rows(
        version.read("rejected_lines"), "file_name", "line"
    )
    assert (file_name.endswith("a.dat"), line) == (True, "bad")


@pytest.mark.parametrize("is_remote", [False, True])
def test_bom_is_preserved_on_any_line(spark, tmp_path, remote, is_remote):
    bom_line = "\ufeff1::1::4::0"
    plain_line = "2::1::3::0"
    (tmp_path / "mark first [a,b].dat").write_text(
        f"{bom_line}\n{plain_line}\n{bom_line}", "utf-8"
    )
    (tmp_path / "second.dat").write_text(f"{plain_line}\n{bom_line}\n", "utf-8")
    (tmp_path / "third.dat.gz").write_bytes(gzip.compress(bom_line.encode()))
    (tmp_path / "_ignored.dat").write_text(bom_line, "utf-8")
    (tmp_path / "empty.dat").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        actual = collect_sorted_rows(
            lines.read_lines(spark, remote if is_remote else str(tmp_path)), "line"
        )
    assert actual == [(plain_line,)] * 2 + [(bom_line,)] * 4


def test_only_files_with_bom_are_copied(spark, tmp_path, remote):
    (tmp_path / "a.dat").write_text("\ufefffirst\n" + "more\n" * 300_000, "utf-8")
    (tmp_path / "b.dat").write_text("plain\n" * 300_000, "utf-8")
    uncopied_uris = [
        uri
        for uri in lines.read_lines(spark, remote).inputFiles()
        if uri.endswith(".dat")
    ]
    assert uncopied_uris == [f"{remote}/b.dat"]
    numbered_lines_df = lines.read_numbered_lines(spark, f"{remote}/a.*").filter(
        "line != 'more'"
    )
    assert collect_sorted_rows(numbered_lines_df, "line_id", "line") == [
        (1, "\ufefffirst")
    ]


def test_magic_bytes_check_reads_only_start_of_large_file(spark, tmp_path, remote):
    with (tmp_path / "sparse.dat").open("wb") as file:
        file.write(b"abc")
        file.truncate(1 << 32)
    (tmp_path / "empty.gz").touch()
    uris = [f"{remote}/sparse.dat", f"{remote}/empty.gz"]
    assert ranges.filter_files_by_magic_bytes(spark, uris, b"abc") == uris[:1]

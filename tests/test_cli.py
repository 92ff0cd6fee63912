"""Tests for the command-line interface. All export files are synthetic."""

import os

import pytest

from halfstar.cli import main
from halfstar.storage.versions import require_latest_version, find_latest_version
from tests.datasets import make_zip
from tests.support import collect_sorted_rows


def test_runs_single_stage_from_zip_directory(spark, tmp_path, capsys):
    archives = {
        "b.zip": {"ratings.dat": "1::1::4::0", "movies.dat": "1::Early (1990)::Saga"},
        "a.zip": {"ratings.dat": "2::1::3::0", "movies.dat": "1::Late (1991)::Saga"},
    }
    (tmp_path / "in").mkdir()
    for mtime, (name, members) in enumerate(archives.items(), start=1):
        (tmp_path / "in" / name).write_bytes(make_zip(members))
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    (tmp_path / "in" / "c.zip").touch()
    main(["run", f"{tmp_path}/in", f"{tmp_path}/out", "--stage", "prepare"])
    [train_path] = [
        path for path in capsys.readouterr().out.split() if path.endswith("/train")
    ]
    assert collect_sorted_rows(spark.read.parquet(train_path), "user_id", "title") == [
        (1, "Late"),
        (2, "Late"),
    ]
    assert find_latest_version(spark, f"{tmp_path}/out/fit") is None
    unreadable_df = require_latest_version(spark, f"{tmp_path}/out/prepare").read(
        "unreadable_archives"
    )
    assert [row.file_name[-5:] for row in unreadable_df.collect()] == ["c.zip"]


def test_directory_without_zip_files_raises_and_publishes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["run", str(tmp_path), f"{tmp_path}/out"])
    assert find_latest_version(spark, f"{tmp_path}/out/prepare") is None


def test_load_text_keeps_last_record_per_movie(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::1::4::0\n1::2::4::0\n")
    (tmp_path / "movies-1.dat").write_text(
        "1::First::Saga\n2::First::Saga\n2::Second::Saga\n"
    )
    (tmp_path / "movies-2.dat").write_text("1::Third::Saga\n")
    main(
        [
            "load-text",
            f"{tmp_path}/ratings.dat",
            f"{tmp_path}/movies-*",
            f"{tmp_path}/out",
        ]
    )
    ratings_df = require_latest_version(spark, f"{tmp_path}/out").read("ratings")
    assert collect_sorted_rows(ratings_df, "item_id", "title") == [
        (1, "Third"),
        (2, "Second"),
    ]


def test_query_result_can_be_saved(spark, odd, tmp_path):
    main(["query", "dataset_preview", odd, "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["query", "dataset_preview", odd, "--out-dir", str(tmp_path)])


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "root mean squared error" in capsys.readouterr().out

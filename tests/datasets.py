"""Small input tables for tests. All titles, lines and corrupt archives are synthetic."""

import io
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

RATING_COLUMNS = {
    "user_id": pa.int64(),
    "item_id": pa.int64(),
    "rating": pa.float64(),
    "ts": pa.int64(),
}
LINE_COLUMNS = {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
TABLE_COLUMNS = {
    "ratings": RATING_COLUMNS,
    "probe_ratings": RATING_COLUMNS,
    "movies": {"item_id": pa.int64(), "title": pa.string(), "genres": pa.string()},
    "rating_feed": {
        "event_id": pa.int64(),
        **RATING_COLUMNS,
        "received_at": pa.timestamp("us", "UTC"),
    },
    "rating_lines": LINE_COLUMNS,
    "movie_lines": LINE_COLUMNS,
    "rating_archives": {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "zip_bytes": pa.binary(),
    },
}

START_TS = 1_500_000_000
END_OF_2019_TS = 1_577_836_799
HOT_USER_ID = 7
LONG_ID = 5_000_000_123

INVALID_RATINGS = [
    (None, 1, 3.0, START_TS),
    (1, None, 3.0, START_TS),
    (1, 1, None, START_TS),
    (1, 1, 3.0, None),
    (None, None, None, None),
    *(
        (2, 2, value, START_TS)
        for value in (0.0, -1.0, 3.7, 5.5, float("nan"), float("inf"))
    ),
]

EDGE_CASE_MOVIES = [
    (0, "Ferry (1970) (2000)", "Farce|Farce|"),
    (1, "Ferry ()", "farce"),
    (2, "Ferry(2000)", "Farce "),
    (3, None, None),
    (4, "", ""),
    (5, "Late (2019)", "Féerie|Saga"),
    (6, "Later (2031)", "\U0001f3ac"),
    (7, "Huge (2147483648)", "Ａ"),
    (8, "Largest (2147483647)", "Saga|Féerie"),
    (9, "Tiny (02)", "|"),
    (10, "Broken off (1999)\n", "Saga"),
    (11, "Other digits (١٩٩٩)", "Saga"),
    (LONG_ID, 'Tide: Part "Two", The (1999)', "Caper"),
]

EDGE_CASE_RATING_LINES = [
    "1::2::3.5::1500000000",
    "1::2::3.5::1500000000",
    " 007 :: 2 :: 04.50 :: 0 ",
    "999999999999999999::3::5::9999999999",
    "",
    "   ",
    "\t",
    "user::item::rating::time",
    "1,2,3,4",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "+1::2::3::4",
    "1::1234567890123456789::3::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::3e0::4",
    "1::2::5.5::4",
    "1::2::0::4",
    "1::2::3.50000000000000000001::4",
    "1::2::3::1500000000000",
    "1::2::3::4\N{LINE SEPARATOR}",
    "١::2::3::4",
]

EDGE_CASE_MOVIE_LINES = [
    '2::Tide: Part "Two", The (1999)::Caper',
    "3::First (2001)::Saga",
    " 03 ::",
    "4::a::b::c",
    "5",
    "6:::x::y",
    "",
    "id::title::genres",
    "-7::Signed (2000)::Saga",
]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = TABLE_COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def to_delimited_lines(rows: list[tuple]) -> list[str]:
    return ["::".join(map(str, row)) for row in rows]


def random_ratings(
    n: int, seed: int, users: int = 60, n_items: int = 45
) -> list[tuple]:
    """Generate ratings with movie, user and interaction effects. A third come from the hot user."""
    rng = np.random.default_rng(seed)
    user = np.where(
        rng.random(n) < 1 / 3, HOT_USER_ID, (users * rng.random(n) ** 2).astype(int) - 3
    )
    item = (n_items * rng.random(n) ** 2).astype(int)
    interaction = (user % 2 - 0.5) * (item % 2 - 0.5) * 3
    mean_rating = 3.3 + (item % 5 - 2) * 0.4 + (user % 3 - 1) * 0.4 + interaction
    rating = np.clip(np.round(2 * rng.normal(mean_rating, 0.5)) / 2, 0.5, 5)
    ts = rng.integers(START_TS, END_OF_2019_TS, n)
    return list(
        zip(user.tolist(), (n_items - 1 - item).tolist(), rating.tolist(), ts.tolist())
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build edge-case input tables.

    They cover a hot user, duplicates, nulls, single-rating users, movies missing from the catalog
    and malformed text.
    """
    base_ratings = random_ratings(900, seed=1)
    sparse_ratings = [
        (100 + k, 100 + k % 4, 0.5 + k / 2, START_TS + k) for k in range(7)
    ]
    boundary_ratings = [(LONG_ID, LONG_ID, 5.0, END_OF_2019_TS), (1, LONG_ID, 0.5, 0)]
    timestamp_ties = [(3, 20, 2.0, END_OF_2019_TS), (3, 20, 4.5, END_OF_2019_TS)]
    ratings = (
        base_ratings
        + base_ratings[:40]
        + base_ratings[:1] * 30
        + sparse_ratings
        + boundary_ratings
        + timestamp_ties
    )
    cold_start_ratings = [
        (999, 20, 4.0, START_TS),
        (1, 999, 4.0, START_TS),
        (1, 20, 1.0, 9_999_999_999),
    ]
    genres = ("Farce", "Saga", "Caper|Farce", "Saga|Caper")
    movies = [(k, f"Ferry {k} ({2005 + k % 7})", genres[k % 4]) for k in range(12, 42)]
    updated_ratings = [
        (*row[:2], 5.0, row[3] + k % 3 - 1) for k, row in enumerate(base_ratings[50:80])
    ]
    feed_ratings = (
        random_ratings(150, seed=3, users=70)
        + base_ratings[:20] * 2
        + updated_ratings
        + cold_start_ratings
    )
    first_received_at = datetime(2020, 1, 1, tzinfo=UTC) - timedelta(microseconds=1)
    events = [
        (k, *row, first_received_at + timedelta(hours=k))
        for k, row in enumerate(feed_ratings + INVALID_RATINGS)
    ]
    rating_lines = EDGE_CASE_RATING_LINES + to_delimited_lines(base_ratings)
    movie_lines = EDGE_CASE_MOVIE_LINES + to_delimited_lines(movies)
    valid_archive = make_zip(
        {
            "a/ratings.dat": "\r\n".join(rating_lines),
            "a/movies.dat": "\n".join(movie_lines) + "\n",
        }
    )
    archives = [
        valid_archive,
        valid_archive[:-30],
        None,
        make_zip(
            {
                "ratings.dat": "\n".join(to_delimited_lines(sparse_ratings)),
                "tags.dat": "1::2::3::4",
            }
        ),
        make_zip({"b/movies.dat": b"12::Caf\xe9 (1990)::Saga", "b/ratings.dat": ""}),
    ]
    return {
        "ratings": ratings + INVALID_RATINGS[::2] * 2,
        "probe_ratings": random_ratings(250, seed=2) * 2
        + cold_start_ratings
        + INVALID_RATINGS,
        "movies": [*EDGE_CASE_MOVIES, *movies, (999, "Never rated (2018)", "Saga")],
        "rating_feed": events + events[::5],
        "rating_lines": [
            (k, f"part-{k // 9}.dat", line) for k, line in enumerate(rating_lines)
        ],
        "movie_lines": [(k, "movies.dat", line) for k, line in enumerate(movie_lines)],
        "rating_archives": [
            (k, "export.zip", content) for k, content in enumerate(archives)
        ],
    }

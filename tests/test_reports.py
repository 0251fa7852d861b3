"""Hand-computed cases for genre figures, refreshed lists, CSV intake and the catalog and feed reports."""

import datetime as dt

from reelrank.operators import catalog as cat
from reelrank.operators import profiling as prof
from reelrank.operators.genres import genre_performance
from tests.builders import table

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)

TITLES = [
    {"anime_id": 1, "title": "One", "genre": "Drama, Slice of Life, Drama", "type": "TV", "members": 2000,
     "score": 7.0, "favorites": 5, "episodes": "12"},
    {"anime_id": 1, "title": "One", "genre": "Drama, Slice of Life, Drama", "type": "TV", "members": 2000,
     "score": 7.0, "favorites": 5, "episodes": "12"},
    {"anime_id": 2, "title": "Two", "genre": "Drama", "type": "TV", "members": 1000, "score": 9.0,
     "favorites": 9, "episodes": "1"},
    {"anime_id": 3, "title": "Three", "type": "Movie", "members": 3000, "score": 7.0, "favorites": None,
     "episodes": "24"},
    {"anime_id": 4, "title": "Four", "genre": "Drama", "members": 5000, "favorites": 50, "episodes": "Unknown"},
]


def _line(user, title, score, edited="100"):
    return {"username": user, "anime_id": title, "my_score": score, "my_last_updated": edited}


def test_genre_performance(spark):
    entries = [_line("ann", "1.0", "8"), _line("ann", "2", "6"), _line("bob", "2", "0"), _line("bob", "99", "9")]
    play = {"time": NOON, "received_at": NOON, "anime_id": "1", "watchDuration": "10.0"}
    events = [play | {"source_file": "a"}, play | {"source_file": "b"}, play | {"watchDuration": "5", "source_file": "b"}]
    got = {r.tag: tuple(r)[1:] for r in genre_performance(
        table(spark, "series", TITLES), table(spark, "list_entries", entries),
        table(spark, "watch_events", events)).collect()}
    assert got == {"Drama": (3, 3, 2, 2, 7.0, 2, 15.0), "SliceofLife": (1, 1, 1, 1, 8.0, 2, 15.0),
                   "": (1, 0, 0, 0, None, 0, 0.0)}


def test_catalog_top_lists(spark):
    series = table(spark, "series", TITLES)
    assert [(r.rank, r.anime_id) for r in cat.top_by_audience(series, 3).collect()] == [(1, 4), (2, 3), (3, 1)]
    # 1000 members are not above 1000; equal scores go by id; no score comes last
    assert [r.anime_id for r in cat.top_rated(series, 1000, 3).collect()] == [1, 3, 4]


def test_profile_sections(spark):
    titles = cat.titles_with_episodes(table(spark, "series", TITLES))
    shares = {r.type: (r.titles, r.percent) for r in prof.value_shares(titles, "type").collect()}
    assert shares == {"TV": (2, 50.0), "Movie": (1, 25.0), None: (1, 25.0)}
    assert [tuple(r) for r in prof.top_values(titles, "genre", 1).collect()] == [(1, "Drama", 2)]
    described = prof.describe_columns(titles, ["episodes", "favorites"], "series").collect()
    assert [(r["column"], r["count"], r["min"], r["max"]) for r in described] == [
        ("episodes", 3, 1.0, 24.0), ("favorites", 3, 5.0, 50.0)]
    cells = {(r.x_bin, r.y_bin): r["count"] for r in prof.density_grid(titles, "members", "score", "g", 2).collect()}
    assert cells == {(1, 2): 1, (2, 1): 2}

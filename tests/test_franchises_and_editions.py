"""Hand-computed and brute-force cases of franchises, the cleaned edition, drop-off and tastes."""

import random
from collections import Counter

import pytest

from reelrank.operators import editions
from reelrank.operators.editions import dense_ratings
from reelrank.operators.franchises import franchise_watch_order
from reelrank.operators.ratings import episode_dropoff, ratings
from reelrank.operators.tastes import upcoming_by_taste
from tests.builders import table


def test_franchises_follow_chains_of_links(spark):
    def title(anime_id, related, aired):
        return {"anime_id": anime_id, "title": f"t{anime_id}", "related": related, "aired": aired}

    series = table(spark, "series", [
        title(1, "{'Sequel': [{'id': 5, 'name': 'x'}, {'id': 99, 'name': 'y'}]}", "{'from': '2010-05-01', 'to': None}"),
        title(5, "[]", "{'from': None, 'to': None}"),
        title(3, "{'Prequel': [{'id': 5}], 'Other': [{'id': 3}]}", "{'from': '2001-02-03'}"),
        title(3, "{'Prequel': [{'id': 5}], 'Other': [{'id': 3}]}", "{'from': '2001-02-03'}"),
        title(7, "{'Other': [{'id': 99}]}", "{'from': '2001-02-31'}"),   # 99 is no title; no such day
        title(8, None, None)])
    got = {r.anime_id: (r.franchise_id, r.position, r.titles) for r in franchise_watch_order(series).collect()}
    assert got == {3: (1, 1, 3), 1: (1, 2, 3), 5: (1, 3, 3), 7: (7, 1, 1), 8: (8, 1, 1)}


@pytest.mark.parametrize("fewest", [1, 2, 3, 4, 30])
def test_dense_ratings_equal_removal_one_by_one(spark, fewest):
    rng = random.Random(fewest)
    pairs = {(f"v{rng.randrange(40)}", int(rng.random() ** 2 * 40)) for _ in range(160)}
    # a chain that unravels one end at a time
    pairs |= {(f"c{k}", 100 + k + d) for k in range(6) for d in (0, 1)}
    left = set(pairs)
    while True:
        viewers, titles = Counter(v for v, _ in left), Counter(t for _, t in left)
        thin = next((p for p in left if viewers[p[0]] < fewest or titles[p[1]] < fewest), None)
        if thin is None:
            break
        left.remove(thin)
    rows = dense_ratings(spark.createDataFrame(sorted(pairs), "username string, anime_id bigint"), fewest, fewest)
    assert sorted(map(tuple, rows.collect())) == sorted((v, t, viewers[v], titles[t]) for v, t in left)


def test_a_chain_of_removals_does_not_store_all_ratings_each_time(spark, monkeypatch):
    block = [(f"v{v}", t) for v in range(40) for t in range(40)]
    chain = [(f"c{k}", 100 + k + d) for k in range(8) for d in (0, 1)]
    pairs = spark.createDataFrame(block + chain, "username string, anime_id bigint")
    stored, checkpoint = [], editions.reliable_checkpoint

    def counted(df):
        out = checkpoint(df)
        stored.append(out.count())
        return out

    monkeypatch.setattr(editions, "reliable_checkpoint", counted)
    want = sorted((v, t, 40, 40) for v, t in block)
    assert sorted(map(tuple, dense_ratings(pairs, 2, 2).collect())) == want
    assert sum(stored) < 3 * len(block)
    # with more removed keys than are sent to every task
    monkeypatch.setattr(editions, "SENT", 1)
    assert sorted(map(tuple, dense_ratings(pairs, 2, 2).collect())) == want


def _entry(name, anime_id, watched=None, score="0", updated="1"):
    return {"username": name, "anime_id": str(anime_id), "my_watched_episodes": watched, "my_score": score,
            "my_last_updated": updated}


def test_dropoff_counts_latest_entries_up_to_the_last_episode(spark):
    entries = table(spark, "list_entries", [
        _entry("a", 1, "3"), _entry("a", 1, "3"), _entry("a", 1, "9", updated="0"), _entry("b", 1, "40"),
        _entry("c", 1, "12.0"), _entry("d", 1, "0"), _entry("e", 1, None), _entry("f", 1, "many"),
        _entry("a", 2, "40"), _entry("a", 3, "1")])
    series = table(spark, "series", [{"anime_id": 1, "episodes": "12"}, {"anime_id": 2, "episodes": "Unknown"}])
    got = sorted(map(tuple, episode_dropoff(entries, series).collect()))
    assert got == [(1, 3, 1, 3, 1.0, False), (1, 12, 2, 2, pytest.approx(2 / 3), True), (2, 40, 1, 1, 1.0, False)]


def test_unaired_titles_by_taste(spark):
    def title(anime_id, genre, status="Not yet aired"):
        return {"anime_id": anime_id, "title": f"t{anime_id}", "genre": genre, "status": status}

    series = table(spark, "series", [
        title(1, "Drama", "Finished Airing"), title(2, "Drama, Space", "Finished Airing"),
        title(10, "Space"), title(11, "Drama, Space"), title(12, "Space, Drama"), title(13, None), title(14, "Drama")])
    entries = table(spark, "list_entries", [_entry("a", 1, score="9"), _entry("a", 2, score="4"), _entry("z", 77, score="5")])
    viewers = table(spark, "viewers", [{"user_id": k, "username": n} for k, n in enumerate(("a", "a", "z", None))])
    rows = upcoming_by_taste(ratings(entries), viewers, series, k=4).collect()
    # drama 6.5, space 4, no genre: the mean of all, 6.5
    want = [(1, 13, 6.5), (2, 14, 6.5), (3, 11, 5.25), (4, 12, 5.25)]
    assert sorted((r.user_id, r["rank"], r.anime_id, r.match) for r in rows) == [(u, *w) for u in (0, 1) for w in want]
    none = upcoming_by_taste(ratings(entries), viewers, series.where("status <> 'Not yet aired'"))
    assert none.count() == 0

"""The catalog: one row per title, typed counters, display and block rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import contains_any, split_tags, whole_number
from reelrank.operators.ranking import top_k

# Genre terms that keep a title out of trending and filtered answers.
DEFAULT_BLOCKED = ("Hentai", "hentai")


def distinct_titles(series: DataFrame) -> DataFrame:
    """One row per ``anime_id``; repeated scraped pages are identical copies.

    Deduplicating on the key alone (not every column) keeps the shuffle to
    the id and one copy of each row, with partial aggregation map-side.
    """
    return series.dropDuplicates(["anime_id"])


def titles_with_episodes(series: DataFrame) -> DataFrame:
    """Distinct titles with ``episodes`` read as a whole number (else null)."""
    return distinct_titles(series).withColumn("episodes", whole_number("episodes"))


def typed_catalog_columns() -> list[str]:
    """Columns of the typed catalog, in order."""
    return ["anime_id", "title", "type", "source", "status", "rating", "airing", "episodes",
            "score", "scored_by", "popularity", "members", "favorites", "genre", "tags",
            "image_url", "related"]


def typed_catalog(series: DataFrame) -> DataFrame:
    """One clean row per title: counters typed, genre split into tags."""
    return distinct_titles(series).select(
        "anime_id", "title", "type", "source", "status", "rating", "airing",
        whole_number("episodes").alias("episodes"),
        *[F.col(c).cast("double").alias(c)
          for c in ("score", "scored_by", "popularity", "members", "favorites")],
        "genre",
        split_tags("genre").alias("tags"),
        "image_url", "related")


def top_by_audience(series: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most members, with their score."""
    titles = distinct_titles(series.select("anime_id", "title", "members", "score"))
    ranked = top_k(titles, [F.col("members").desc_nulls_last(), F.col("anime_id")], k)
    return ranked.select("rank", "anime_id", "title", "members", "score")


def top_rated(series: DataFrame, min_audience: float = 1000, k: int = 10) -> DataFrame:
    """The ``k`` best-scored titles with members strictly above ``min_audience``."""
    # Copies of a title are identical, so the row filter may run before the
    # de-duplication; it then reaches the Parquet scan and shrinks the shuffle.
    titles = distinct_titles(series.where(F.col("members") > min_audience)
                             .select("anime_id", "title", "members", "score"))
    ranked = top_k(titles, [F.col("score").desc_nulls_last(), F.col("anime_id")], k)
    return ranked.select("rank", "anime_id", "title", "members", "score")


def popular_titles(series: DataFrame) -> DataFrame:
    """Titles with at least one episode, which may be served to anyone."""
    return distinct_titles(
        series.withColumn("episodes", whole_number("episodes"))
        .where(F.col("episodes") > 0)
        .select("anime_id", "title", "image_url", "episodes", "related", "genre", "favorites"))


def popular_fallback(series: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-favourited titles with at least one episode.

    Served to viewers without a stored list; null and "Unknown" episode
    counts do not qualify.
    """
    ranked = top_k(popular_titles(series), [F.col("favorites").desc_nulls_last(), F.col("anime_id")], k)
    return ranked.select("rank", "anime_id", "title", "image_url", "episodes",
                         "related", "genre")


def exclude_blocked(df: DataFrame, terms=DEFAULT_BLOCKED, col: str = "genre") -> DataFrame:
    """Drop rows whose ``col`` names a blocked term (case-sensitive substring).

    Rows with a null ``col`` are kept.
    """
    return df.where(~contains_any(col, list(terms)))


def blocked_genre_filter(series: DataFrame, terms=DEFAULT_BLOCKED) -> DataFrame:
    """Catalog titles whose genre names none of ``terms``."""
    return distinct_titles(exclude_blocked(series.select("anime_id", "title", "genre"), terms))


# Display-card defaults: hosts of the old and new image servers, the
# placeholder image, the site the cards link to, and the title length.
CARD_DEFAULTS = {
    "old_host": "media.oldcdn.invalid",
    "new_host": "img.cdn.invalid",
    "default_image": "https://img.cdn.invalid/images/default.jpg",
    "site": "https://site.invalid/",
    "max_title": 21,
    "default_tag": "Comedy",
}


def catalog_cards(series: DataFrame, **overrides) -> DataFrame:
    """Fields of a display card per title.

    ``card_title`` decodes every ``&#039`` (with an optional ``;``) to an
    apostrophe and shortens titles over ``max_title`` code points to that
    many plus ``...``; ``image`` falls back to the placeholder and moves the
    old host to the new one; ``link`` points at the title page unless the
    title has no related entries; ``tag1``/``tag2`` are the first two
    trimmed genre pieces, the first defaulting to ``Comedy``.
    """
    cfg = {**CARD_DEFAULTS, **overrides}
    n = int(cfg["max_title"])
    decoded = F.regexp_replace("title", "&#039;?", "'")
    card_title = (F.when(F.char_length(decoded) > n,
                         F.concat(F.substring(decoded, 1, n), F.lit("...")))
                  .otherwise(decoded))
    raw_image = F.coalesce(F.nullif(F.col("image_url"), F.lit("")),
                           F.lit(cfg["default_image"]))
    image = F.replace(raw_image, F.lit(cfg["old_host"]), F.lit(cfg["new_host"]))
    no_related = F.col("related").isNull() | F.col("related").isin("", "[]")
    link = (F.when(no_related, F.lit(cfg["site"]))
            .otherwise(F.concat(F.lit(cfg["site"] + "title/"),
                                F.col("anime_id").cast("string"))))
    pieces = F.split("genre", ",")
    first = F.trim(F.get(pieces, 0))
    second = F.trim(F.get(pieces, 1))
    tag1 = F.coalesce(F.nullif(first, F.lit("")), F.lit(cfg["default_tag"]))
    tag2 = F.nullif(second, F.lit(""))
    return distinct_titles(series).select(
        "anime_id", card_title.alias("card_title"), image.alias("image"),
        link.alias("link"), tag1.alias("tag1"), tag2.alias("tag2"))

"""Feature vectors of titles and viewers, and the rating training frame.

Vectors are built with Spark ML stages (``StringIndexer``,
``OneHotEncoder``, ``CountVectorizerModel``, ``VectorAssembler``,
``StandardScaler``).  Only bounded things reach the driver: the labels of
small category columns, the tag vocabulary of dense vectors and scaler
statistics.  The tag vocabulary is
fixed explicitly (occurrences descending, ties by tag) so slots do not
move with partitioning.

Two recipes exist.  ``raw`` (the one the rating models train on): item
one-hots of type, source, status and audience rating, six counters and tag
counts; user vectors of eight activity counters.  ``cleaned``: item
one-hots also of airing and the aired text, counters, tags, duration in
minutes and first-aired year; user vectors of a gender one-hot and eight
counters including the mean score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, OneHotEncoder, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import split_tags, whole_number
from reelrank.operators import catalog as cat
from reelrank.operators.ranking import ranked_within
from reelrank.operators.sequence import positions_and_running_max
from reelrank.session import reliable_checkpoint

ITEM_CATEGORIES = ["type", "source", "status", "rating"]
ITEM_COUNTERS = ["episodes", "score", "scored_by", "popularity", "members", "favorites"]
USER_COUNTERS = ["user_watching", "user_completed", "user_onhold", "user_dropped",
                 "user_plantowatch", "user_days_spent_watching", "stats_rewatched",
                 "stats_episodes"]

CLEANED_ITEM_CATEGORIES = ["type", "source", "status", "rating", "airing", "aired"]
CLEANED_ITEM_COUNTERS = ["episodes", "score", "popularity", "members", "favorites"]
CLEANED_ITEM_EXTRAS = ["duration_min", "aired_from_year"]
CLEANED_USER_CATEGORIES = ["gender"]
CLEANED_USER_COUNTERS = ["user_watching", "user_onhold", "user_dropped", "user_plantowatch",
                         "user_days_spent_watching", "stats_rewatched", "stats_episodes",
                         "stats_mean_score"]


# ---------------------------------------------------------------- categories

def long_categories(titles: DataFrame, cols: list[str]) -> DataFrame:
    """(anime_id, column, value) for every non-null category value."""
    return (titles.select("anime_id", *[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot(["anime_id"], cols, "column", "value")
            .where(F.col("value").isNotNull()))


def category_index(titles: DataFrame, cols: list[str] = ITEM_CATEGORIES) -> DataFrame:
    """Per column, each value's title count and 0-based index by count
    descending, ties by value (code-point order)."""
    counts = (long_categories(titles, cols).groupBy("column", "value")
              .agg(F.count("*").alias("titles")))
    ranked = ranked_within(counts, ["column"], [F.col("titles").desc(), F.col("value")], None,
                           rank_col="pos")
    return ranked.select("column", "value", "titles", (F.col("pos") - 1).alias("idx"))


def one_hot_positions(titles: DataFrame, cols: list[str] = ITEM_CATEGORIES) -> DataFrame:
    """Per (title, column): block size (values - 1) and the hot position,
    null for the last value (an all-zero block)."""
    index = category_index(titles, cols)
    sizes = index.groupBy("column").agg((F.count("*") - 1).cast("int").alias("size"))
    return (long_categories(titles, cols)
            .join(index.select("column", "value", "idx"), ["column", "value"])
            .join(F.broadcast(sizes), "column")  # one row per column
            .select("anime_id", "column", "size",
                    F.when(F.col("idx") < F.col("size"), F.col("idx")).cast("int").alias("hot")))


def _encoder_stages(df: DataFrame, cols: list[str], handle_invalid: str = "error"):
    """Fitted indexers plus one-hot encoders for the columns with at least
    two values (a single-valued column contributes an empty block).

    For columns with a small fixed set of values: the labels are gathered.
    """
    indexer = StringIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols],
                            stringOrderType="frequencyDesc",
                            handleInvalid=handle_invalid).fit(df)
    encoded = [c for c, labels in zip(cols, indexer.labelsArray) if len(labels) > 1]
    stages = [indexer]
    if encoded:
        stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in encoded],
                                    outputCols=[f"{c}_vec" for c in encoded],
                                    dropLast=True, handleInvalid=handle_invalid))
    return stages, [f"{c}_vec" for c in encoded]


# ---------------------------------------------------------------- tags

def tag_vocabulary(titles: DataFrame) -> DataFrame:
    """Distinct genre tags with occurrences, titles holding them and slot.

    Slot: position by occurrences descending, ties by tag ascending.  A
    tag repeated in one genre counts each time; a null genre is the tag ''.
    """
    per_title = (titles.select("anime_id", F.explode(split_tags("genre")).alias("tag"))
                 .groupBy("tag", "anime_id").agg(F.count("*").alias("n")))
    vocab = per_title.groupBy("tag").agg(F.sum("n").alias("occurrences"),
                                        F.count("*").alias("titles"))
    ranked = ranked_within(vocab, [], [F.col("occurrences").desc(), F.col("tag")], None, "pos")
    return ranked.select("tag", (F.col("pos") - 1).cast("int").alias("slot"),
                         "occurrences", "titles")


def _vocabulary_list(titles: DataFrame) -> list[str]:
    """The tags in slot order, as every dense item vector lists them all."""
    rows = tag_vocabulary(titles).select("slot", "tag").collect()
    return [r["tag"] for r in sorted(rows, key=lambda r: r["slot"])]


# ---------------------------------------------------------------- items

def _parsed_items(series: DataFrame) -> DataFrame:
    """Distinct titles with counters as doubles, tags split, duration in
    minutes ("1 hr. 5 min." is 65) and the first-aired year."""
    duration = F.col("duration")
    hours = F.regexp_extract(duration, r"(\d+) hr", 1).try_cast("double")
    minutes = F.regexp_extract(duration, r"(\d+) min", 1).try_cast("double")
    seconds = F.regexp_extract(duration, r"(\d+) sec", 1).try_cast("double")
    any_part = hours.isNotNull() | minutes.isNotNull() | seconds.isNotNull()
    duration_min = F.when(any_part, F.coalesce(hours, F.lit(0.0)) * 60
                          + F.coalesce(minutes, F.lit(0.0))
                          + F.coalesce(seconds, F.lit(0.0)) / 60)
    aired_year = F.regexp_extract("aired", r"'from': '(\d{4})", 1).try_cast("double")
    return cat.distinct_titles(series).select(
        "anime_id", "type", "source", "status", "rating",
        F.col("airing").cast("string").alias("airing"), "aired",
        whole_number("episodes").cast("double").alias("episodes"),
        *[F.col(c).cast("double").alias(c)
          for c in ("score", "scored_by", "popularity", "members", "favorites")],
        "genre", split_tags("genre").alias("tags"),
        duration_min.alias("duration_min"), aired_year.alias("aired_from_year"))


def _fit_item_pipeline(kept: DataFrame, categories: list[str], counters: list[str],
                       extras: list[str]) -> PipelineModel:
    stages, vec_cols = _encoder_stages(kept, categories)
    tags = CountVectorizerModel.from_vocabulary(_vocabulary_list(kept), inputCol="tags",
                                                outputCol="tag_counts")
    assembler = VectorAssembler(inputCols=vec_cols + counters + ["tag_counts"] + extras,
                                outputCol="features")
    return Pipeline(stages=[*stages, tags, assembler]).fit(kept)


def _usable(items: DataFrame, required: list[str]) -> DataFrame:
    return items.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in required)))


def item_encoder(series: DataFrame) -> PipelineModel:
    """The category and tag indexes of ``item_profiles``, learned over its titles."""
    kept = _usable(_parsed_items(series), ITEM_CATEGORIES + ITEM_COUNTERS)
    return _fit_item_pipeline(kept, ITEM_CATEGORIES, ITEM_COUNTERS, [])


def encoded_items(series: DataFrame, encoder: PipelineModel) -> DataFrame:
    """One feature vector per usable title by given indexes: (anime_id, features)."""
    kept = _usable(_parsed_items(series), ITEM_CATEGORIES + ITEM_COUNTERS)
    return encoder.transform(kept).select("anime_id", "features")


def item_profiles(series: DataFrame) -> DataFrame:
    """One feature vector per usable title: (anime_id, features).

    Titles with every category and counter present; one-hots of type,
    source, status, rating, then episodes, score, scored_by, popularity,
    members, favorites, then tag counts.  Encoders are learned over the kept
    titles.
    """
    return encoded_items(series, item_encoder(series))


def _numbered(counts: DataFrame, by: list[Column]) -> DataFrame:
    """Number the rows of ``counts`` from 0 in the order of ``by``, in
    parallel over key ranges."""
    keyed = counts.select(F.struct(*by, F.struct("*").alias("row")).alias("key"), F.lit(0).alias("zero"))
    return positions_and_running_max(keyed, "key", "zero").select("key.row.*", "position")


def cleaned_item_profiles(series: DataFrame) -> DataFrame:
    """Sparse vectors of the cleaned recipe: (anime_id, features).

    ``features`` holds size, ascending indices and their non-zero values.
    In order: one-hots of type, source, status, rating, airing and the aired
    text (values by title count, ties by value; the last one sets nothing),
    episodes, score, popularity, members, favorites, tag counts, duration in
    minutes and first-aired year.  The aired text is nearly unique per
    title, so the category index is a table joined to the titles and never
    gathered.
    """
    cats, counters, extras = CLEANED_ITEM_CATEGORIES, CLEANED_ITEM_COUNTERS, CLEANED_ITEM_EXTRAS
    kept = reliable_checkpoint(_usable(_parsed_items(series), cats + counters + extras))

    values = long_categories(kept, cats).withColumn(
        "block", F.array_position(F.array(*map(F.lit, cats)), F.col("column")))
    counts = values.groupBy("block", "value").agg(F.count("*").alias("titles"))
    index = reliable_checkpoint(_numbered(counts, [F.col("block"), -F.col("titles"), F.col("value")]))
    # one row per category column
    blocks = index.groupBy("block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    sizes = {r.block: r for r in blocks.collect()}
    one_hots = sum(r.n - 1 for r in sizes.values())
    # the last value of a block has no place, so each block starts one earlier than it is numbered
    last = F.array_contains(F.array(*[F.lit(r.first + r.n - 1) for r in sizes.values()] or [F.lit(-1)]),
                            F.col("position"))
    hot = (values.join(index, ["block", "value"]).where(~last)
           .select("anime_id", (F.col("position") - F.col("block") + 1).alias("i"), F.lit(1.0).alias("v")))

    tags = kept.select("anime_id", F.explode("tags").alias("tag")).groupBy("anime_id", "tag").agg(
        F.count("*").alias("n"))
    slots = reliable_checkpoint(_numbered(tags.groupBy("tag").agg(F.sum("n").alias("total")),
                                          [-F.col("total"), F.col("tag")]))
    n_tags = slots.count()
    tagged = tags.join(slots, "tag").select(
        "anime_id", (F.col("position") + one_hots + len(counters)).alias("i"), F.col("n").cast("double").alias("v"))

    places = [one_hots + k for k in range(len(counters))]
    places += [one_hots + len(counters) + n_tags + k for k in range(len(extras))]
    numbers = kept.select("anime_id", F.inline(F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("i"), F.col(c).alias("v"))
        for i, c in zip(places, counters + extras)])))
    size = one_hots + len(counters) + n_tags + len(extras)
    entries = hot.unionByName(tagged).unionByName(numbers)
    cells = F.sort_array(F.filter(F.collect_list(F.struct("i", "v")), lambda c: c["v"] != 0))
    return entries.groupBy("anime_id").agg(cells.alias("cells")).select(
        "anime_id", sparse(F.lit(size), F.col("cells.i"), F.col("cells.v")).alias("features"))


def sparse(size: Column, indices: Column, values: Column) -> Column:
    """A sparse vector as a struct of size, indices and values."""
    return F.struct(size.cast("bigint").alias("size"), indices.alias("indices"), values.alias("values"))


def joined_sparse(dense: Column, after: Column) -> Column:
    """A dense array followed by a sparse vector, as one sparse vector."""
    first = active_indices(dense).cast("array<bigint>")
    return sparse(F.size(dense) + after["size"],
                  F.concat(first, F.transform(after["indices"], lambda i: i + F.size(dense))),
                  F.concat(F.filter(dense, lambda v: v != 0), after["values"]))


# ---------------------------------------------------------------- users

def user_profiles(viewers: DataFrame, recipe: str = "raw") -> DataFrame:
    """One feature vector per usable account: (user_id, username, features).

    ``raw``: accounts with a name and all eight activity counters; the
    vector is those counters.  ``cleaned``: accounts with id, name, gender
    and counters; a gender one-hot, then eight counters with the mean score.
    Accounts sharing a name each get a row.
    """
    if recipe == "raw":
        cats, counters = [], USER_COUNTERS
    elif recipe == "cleaned":
        cats, counters = CLEANED_USER_CATEGORIES, CLEANED_USER_COUNTERS
    else:
        raise ValueError(f"unknown recipe {recipe!r}")
    required = ["user_id", "username"] + cats + counters
    kept = (viewers.select("user_id", "username", *cats,
                           *[F.col(c).cast("double").alias(c) for c in counters])
            .where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in required))))
    stages, vec_cols = _encoder_stages(kept, cats) if cats else ([], [])
    assembler = VectorAssembler(inputCols=vec_cols + counters, outputCol="features")
    model = Pipeline(stages=[*stages, assembler]).fit(kept)
    return model.transform(kept).select("user_id", "username", "features")


def standardize(fit_rows: DataFrame, rows: DataFrame, col: str = "features",
                out: str = "scaled") -> DataFrame:
    """Centre and scale ``col`` by the mean and sample deviation of
    ``fit_rows``; a position with zero or undefined deviation becomes 0."""
    scaler = StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True)
    return scaler.fit(fit_rows).transform(rows)


def as_array(col: str | Column) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(col) if isinstance(col, str) else col, "float64")


def active_indices(vec_array: Column) -> Column:
    """Ascending positions whose value is not zero, as ``array<int>``."""
    marked = F.transform(vec_array, lambda x, i: F.when(x != 0, i))
    return F.filter(marked, lambda i: i.isNotNull()).cast("array<int>")


# ---------------------------------------------------------------- training frame

def training_frame(ratings: DataFrame, users: DataFrame, items: DataFrame, tasks: int = 1) -> DataFrame:
    """Ratings joined to every account of the same name and to the title's
    vector; ``features`` is the user vector followed by the item vector.

    Inner joins: a rating without a usable account or title is left out.
    With more than one of ``tasks`` the rows are dealt to so many by username,
    as a popular title has far more ratings than any viewer.
    Columns: user_id, username, anime_id, my_score, [split,] features.
    """
    keep = [c for c in ("username", "anime_id", "my_score", "split") if c in ratings.columns]
    ratings = ratings.select(*keep)
    users = users.withColumnRenamed("features", "user_features")
    items = items.withColumnRenamed("features", "item_features")
    if tasks > 1:
        joined = ratings.join(items, "anime_id").repartition(tasks, "username").join(users, "username")
    else:
        joined = ratings.join(users, "username").join(items, "anime_id")
    assembled = VectorAssembler(inputCols=["user_features", "item_features"],
                                outputCol="features").transform(joined)
    return assembled.select("user_id", *keep, "features")

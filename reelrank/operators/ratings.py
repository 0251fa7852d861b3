"""From exported list lines to ratings.

A viewer lists a title once, but the export repeats some lines exactly and
holds later edits of some (viewer, title) pairs.  The *current entry* of a
pair is its latest edit (greatest ``my_last_updated``, ties to the higher
score); a *rating* is a current entry whose score is a real score,
``0 < score <= 10``.  A newer unrated line (score 0) therefore hides older
rated ones.

The merge is one aggregation keyed by (username, title): repeats and edits
collapse map-side before the shuffle, and no single key can be hot because
a viewer lists a title only once apart from edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.parsing import number, whole_number

# Bounds of a real score.
LOW_EXCLUSIVE = 0.0
HIGH_INCLUSIVE = 10.0


def parsed_lines(entries: DataFrame) -> DataFrame:
    """Export lines with the title id, score and edit time read from text."""
    return entries.select(
        "username",
        whole_number("anime_id").alias("anime_id"),
        number("my_score").alias("my_score"),
        number("my_last_updated").alias("updated"),
    )


def current_entries(entries: DataFrame) -> DataFrame:
    """The latest edit of each (username, title id); both must be present.

    Columns: username, anime_id, my_score (null when unreadable),
    last_updated (timestamp).
    """
    lines = parsed_lines(entries).where(
        F.col("username").isNotNull() & F.col("anime_id").isNotNull())
    latest = F.max(F.struct(F.col("updated").alias("u"), F.col("my_score").alias("s")))
    return (lines.groupBy("username", "anime_id")
            .agg(latest.alias("latest"))
            .select("username", "anime_id",
                    F.col("latest.s").alias("my_score"),
                    F.timestamp_seconds(F.col("latest.u")).alias("last_updated")))


def viewer_activity(entries: DataFrame, viewers: DataFrame) -> DataFrame:
    """Per account: its titles, ratings, mean score and share being rewatched.

    Accounts that share a name get the same figures; accounts without a
    current entry have no row.  Of equally late lines with the same score,
    one that is being rewatched is enough.
    """
    lines = entries.select("username", whole_number("anime_id").alias("anime_id"),
                           F.struct(number("my_last_updated").alias("updated"), number("my_score").alias("score"),
                                    F.coalesce(F.col("my_rewatching") == "1", F.lit(False)).alias("again"))
                           .alias("edit"))
    latest = (lines.where("username IS NOT NULL AND anime_id IS NOT NULL")
              .groupBy("username", "anime_id").agg(F.max("edit").alias("edit")))
    score = F.when(real_score(F.col("edit.score")), F.col("edit.score"))
    figures = latest.groupBy("username").agg(
        F.count("*").alias("titles"), F.count(score).alias("ratings"), F.avg(score).alias("mean_score"),
        F.avg(F.col("edit.again").cast("int")).alias("rewatched_share"))
    return viewers.select("user_id", "username").join(figures, "username").select(
        "user_id", "username", "titles", "ratings", "mean_score", "rewatched_share")


def episode_dropoff(entries: DataFrame, series: DataFrame) -> DataFrame:
    """Per title and last watched episode: who stopped there and who got that far.

    The last episode of a current entry is at most the title's number of
    episodes, where the catalog knows it.  Entries without a watched episode
    and titles outside the catalog are left out.  Of equally late lines with
    the same score, the one further on counts.
    """
    edit = F.struct(number("my_last_updated").alias("updated"), number("my_score").alias("score"),
                    whole_number("my_watched_episodes").alias("watched"))
    watched = (entries.select("username", whole_number("anime_id").alias("anime_id"), edit.alias("edit"))
               .where("username IS NOT NULL AND anime_id IS NOT NULL")
               .groupBy("username", "anime_id").agg(F.max("edit").alias("edit"))
               .select("anime_id", F.col("edit.watched").alias("watched")).where("watched >= 1"))
    length = whole_number("episodes")
    titles = series.select("anime_id", F.when(length > 0, length).alias("length")).dropDuplicates(["anime_id"])
    stopped = (watched.join(titles, "anime_id")
               .groupBy("anime_id", F.least("watched", "length").alias("episode"))
               .agg(F.count("*").alias("stopped"), F.first("length").alias("length")))
    title = Window.partitionBy("anime_id")
    reached = F.sum("stopped").over(title.orderBy(F.desc("episode")))
    return stopped.select("anime_id", "episode", "stopped", reached.alias("reached"),
                          (reached / F.sum("stopped").over(title)).alias("share"),
                          F.coalesce(F.col("episode") == F.col("length"), F.lit(False)).alias("final"))


def real_score(score: Column | str, rule: str = "positive") -> Column:
    """A real score: ``0 < s <= 10`` (``positive``) or ``s <= 10, s != 0``."""
    s = F.col(score) if isinstance(score, str) else score
    if rule == "positive":
        return (s > LOW_EXCLUSIVE) & (s <= HIGH_INCLUSIVE)
    if rule == "nonzero":
        return (s <= HIGH_INCLUSIVE) & (s != 0)
    raise ValueError(f"unknown rating rule {rule!r}")


def ratings(entries: DataFrame, rule: str = "positive") -> DataFrame:
    """Current entries holding a real score: username, anime_id, my_score, last_updated."""
    return current_entries(entries).where(real_score("my_score", rule))


QUARANTINE_REASONS = ("no_user", "bad_title", "bad_score", "out_of_range")


def quarantined_lines(entries: DataFrame) -> DataFrame:
    """Export lines that cannot become ratings, with the first failing test.

    Tests in order: no user name, unreadable title id, unreadable score,
    score outside 0..10 (0 means unrated and passes).  Repeated lines give
    repeated rows; the original text is kept.
    """
    title = whole_number("anime_id")
    score = number("my_score")
    reason = (F.when(F.col("username").isNull(), F.lit("no_user"))
              .when(title.isNull(), F.lit("bad_title"))
              .when(score.isNull(), F.lit("bad_score"))
              .when((score < 0) | (score > HIGH_INCLUSIVE), F.lit("out_of_range")))
    return (entries.select("username", "anime_id", "my_score", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Bucket bounds of the reproducible split: buckets 0-71 train, 72-79
# validation, 80-99 test.
SPLIT_SEED = 42
TRAIN_BELOW = 72
VALIDATION_BELOW = 80


def split_bucket(user: Column | str, item: Column | str, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the md5 of ``"<seed>:<user>:<item>"``: first 8 hex digits mod 100."""
    user = F.col(user) if isinstance(user, str) else user
    item = F.col(item) if isinstance(item, str) else item
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), user, item.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_name(bucket: Column) -> Column:
    return (F.when(bucket < TRAIN_BELOW, F.lit("train"))
            .when(bucket < VALIDATION_BELOW, F.lit("validation"))
            .otherwise(F.lit("test")))


def hash_split(df: DataFrame, user: str = "username", item: str = "anime_id",
               seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: train, validation or test, fixed by the pair alone.

    Unlike ``randomSplit`` the assignment does not move when the data is
    repartitioned or re-read, so every model sees the same rows.
    """
    return df.withColumn("split", split_name(split_bucket(user, item, seed)))

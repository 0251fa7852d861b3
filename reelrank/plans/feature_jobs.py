"""Feature jobs: category encodings, tag vocabulary, profiles, training frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import features as fx
from reelrank.operators import ratings as rt
from reelrank.plans.sql_common import TITLES, WHOLE, with_ctes
from reelrank.session import reliable_checkpoint
from reelrank.sources.stores import report
from reelrank.sources.tables import read_table


def _series(spark, tables_dir):
    return read_table(spark, tables_dir, "series")


def genre_tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single genre tags with occurrences, titles and vector slot."""
    return fx.tag_vocabulary(cat.distinct_titles(_series(spark, tables_dir)))


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of each type, source, status and audience-rating value by frequency."""
    return fx.category_index(cat.distinct_titles(_series(spark, tables_dir)))


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator position of each title's category values (last value: none)."""
    return fx.one_hot_positions(cat.distinct_titles(_series(spark, tables_dir)))


def build_item_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dense feature vector per usable title (training recipe)."""
    items = fx.item_profiles(_series(spark, tables_dir))
    return items.select("anime_id", fx.as_array("features").alias("features"))


def build_item_profiles_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title vectors by the cleaned recipe (airing and aired one-hots,
    duration minutes, first-aired year).

    The aired text is nearly unique per title, so its one-hot block is as
    wide as the catalog: vectors are sparse (size, indices, values).
    """
    return fx.cleaned_item_profiles(_series(spark, tables_dir))


def build_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dense vector of eight activity counters per usable account."""
    users = fx.user_profiles(read_table(spark, tables_dir, "viewers"), "raw")
    return users.select("user_id", "username", fx.as_array("features").alias("features"))


def build_user_profiles_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account vectors by the cleaned recipe: gender one-hot then counters."""
    users = fx.user_profiles(read_table(spark, tables_dir, "viewers"), "cleaned")
    return users.select("user_id", "username", fx.as_array("features").alias("features"))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account counter vectors centred and scaled by their own mean and
    sample deviation."""
    users = fx.user_profiles(read_table(spark, tables_dir, "viewers"), "raw")
    scaled = fx.standardize(users, users)
    return scaled.select("user_id", fx.as_array("scaled").alias("scaled"))


def active_feature_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero positions of each title's feature vector."""
    items = fx.item_profiles(_series(spark, tables_dir))
    return items.select("anime_id", fx.active_indices(fx.as_array("features")).alias("indices"))


def assemble_training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating with its account and title vectors concatenated.

    Columns: user_id, username, anime_id, my_score, split, features.
    """
    ratings = rt.hash_split(rt.ratings(read_table(spark, tables_dir, "list_entries")))
    frame = fx.training_frame(ratings, fx.user_profiles(read_table(spark, tables_dir, "viewers")),
                              fx.item_profiles(_series(spark, tables_dir)))
    return frame.withColumn("features", fx.as_array("features"))


def prepare_cleaned_training_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned-recipe preprocessing job: records of rating and the
    account vector followed by the title vector (sparse), checkpointed once
    and counted."""
    ratings = rt.hash_split(rt.ratings(read_table(spark, tables_dir, "list_entries")))
    users = build_user_profiles_cleaned(spark, tables_dir).withColumnRenamed("features", "user_features")
    items = build_item_profiles_cleaned(spark, tables_dir).withColumnRenamed("features", "item_features")
    records = ratings.join(users, "username").join(items, "anime_id").select(
        "user_id", "anime_id", "my_score", "split",
        fx.joined_sparse(F.col("user_features"), F.col("item_features")).alias("features"))
    records = reliable_checkpoint(records)
    report("prepare_cleaned_training_records", records=records.count())
    return records


# ---------------------------------------------------------------- SQL stating each result

def _long_categories(source: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT anime_id, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM {source} "
        f"WHERE {c} IS NOT NULL" for c in fx.ITEM_CATEGORIES)


GENRE_TAG_VOCABULARY_SQL = with_ctes(TITLES) + """,
tags AS (SELECT anime_id, unnest(string_split(replace(coalesce(genre, ''), ' ', ''), ',')) AS tag
         FROM titles),
per_title AS (SELECT tag, anime_id, count(*) AS n FROM tags GROUP BY ALL),
vocab AS (SELECT tag, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS titles
          FROM per_title GROUP BY tag)
SELECT tag, CAST(row_number() OVER (ORDER BY occurrences DESC, tag) - 1 AS INTEGER) AS slot,
       occurrences, titles
FROM vocab
"""

CATEGORY_INDEX_SQL = with_ctes(TITLES) + f""",
long_values AS ({_long_categories('titles')})
SELECT "column", value, count(*) AS titles,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) - 1 AS INTEGER)
         AS idx
FROM long_values GROUP BY "column", value
"""

ONE_HOT_CATEGORIES_SQL = with_ctes(TITLES) + f""",
long_values AS ({_long_categories('titles')}),
idx AS (SELECT "column", value,
               row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) - 1 AS idx
        FROM long_values GROUP BY "column", value),
sizes AS (SELECT "column", count(*) - 1 AS size FROM idx GROUP BY "column")
SELECT l.anime_id, l."column", CAST(s.size AS INTEGER) AS size,
       CAST(CASE WHEN i.idx < s.size THEN i.idx END AS INTEGER) AS hot
FROM long_values l JOIN idx i USING ("column", value) JOIN sizes s USING ("column")
"""

_USER_FILTER = " AND ".join(["username IS NOT NULL"] + [f"{c} IS NOT NULL" for c in fx.USER_COUNTERS])
_USER_LIST = ", ".join(f"CAST({c} AS DOUBLE)" for c in fx.USER_COUNTERS)

BUILD_USER_PROFILES_SQL = f"""
SELECT user_id, username, [{_USER_LIST}] AS features FROM viewers WHERE {_USER_FILTER}
"""

_STATS = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m{i}, stddev_samp(CAST({c} AS DOUBLE)) AS s{i}"
                   for i, c in enumerate(fx.USER_COUNTERS))
_SCALED = ", ".join(
    f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m{i}) / s{i} END"
    for i, c in enumerate(fx.USER_COUNTERS))

STANDARDIZE_FEATURES_SQL = f"""
WITH kept AS (SELECT * FROM viewers WHERE {_USER_FILTER}),
stats AS (SELECT {_STATS} FROM kept)
SELECT user_id, [{_SCALED}] AS scaled FROM kept, stats
"""

_ITEM_REQUIRED = " AND ".join(f"{c} IS NOT NULL" for c in fx.ITEM_CATEGORIES + fx.ITEM_COUNTERS)


_COLUMN_ORDER = 'CASE "column" ' + " ".join(
    f"WHEN '{c}' THEN {i}" for i, c in enumerate(fx.ITEM_CATEGORIES)) + " END"

ITEM_FEATURES_CTE = with_ctes(TITLES) + f""",
kept AS (
  SELECT anime_id, type, source, status, rating,
         CAST({WHOLE.format('episodes')} AS DOUBLE) AS episodes,
         CAST(score AS DOUBLE) AS score, CAST(scored_by AS DOUBLE) AS scored_by,
         CAST(popularity AS DOUBLE) AS popularity, CAST(members AS DOUBLE) AS members,
         CAST(favorites AS DOUBLE) AS favorites,
         string_split(replace(coalesce(genre, ''), ' ', ''), ',') AS tags
  FROM titles),
kept_rows AS (SELECT * FROM kept WHERE {_ITEM_REQUIRED}),
long_values AS ({_long_categories('kept_rows')}),
idx AS (SELECT "column", value,
               row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) - 1 AS idx
        FROM long_values GROUP BY "column", value),
sizes AS (SELECT "column", count(*) - 1 AS size FROM idx GROUP BY "column"),
positions AS (SELECT "column", unnest(range(size)) AS j FROM sizes),
hot AS (SELECT l.anime_id, l."column", i.idx FROM long_values l JOIN idx i USING ("column", value)),
onehot AS (
  SELECT k.anime_id,
         list(CASE WHEN p.j = h.idx THEN 1.0 ELSE 0.0 END
              ORDER BY {_COLUMN_ORDER.replace('"column"', 'p."column"')}, p.j) AS oh
  FROM kept_rows k CROSS JOIN positions p
  JOIN hot h ON h.anime_id = k.anime_id AND h."column" = p."column"
  GROUP BY k.anime_id),
tag_rows AS (SELECT anime_id, unnest(tags) AS tag FROM kept_rows),
tag_counts AS (SELECT anime_id, tag, count(*) AS n FROM tag_rows GROUP BY ALL),
vocab AS (SELECT tag, row_number() OVER (ORDER BY count(*) DESC, tag) AS slot
          FROM tag_rows GROUP BY tag),
tagvec AS (
  SELECT k.anime_id, list(CAST(coalesce(c.n, 0) AS DOUBLE) ORDER BY v.slot) AS tv
  FROM kept_rows k CROSS JOIN vocab v
  LEFT JOIN tag_counts c ON c.anime_id = k.anime_id AND c.tag = v.tag
  GROUP BY k.anime_id),
item_vectors AS (
  SELECT k.anime_id,
         list_concat(coalesce(o.oh, []),
                     [k.episodes, k.score, k.scored_by, k.popularity, k.members, k.favorites],
                     t.tv) AS features
  FROM kept_rows k LEFT JOIN onehot o USING (anime_id) JOIN tagvec t USING (anime_id))
"""

BUILD_ITEM_PROFILES_SQL = ITEM_FEATURES_CTE + "SELECT anime_id, features FROM item_vectors\n"

ACTIVE_FEATURE_INDICES_SQL = ITEM_FEATURES_CTE + """
SELECT anime_id,
       CAST(list_filter(range(len(features)), lambda i: features[i + 1] <> 0) AS INTEGER[]) AS indices
FROM item_vectors
"""

_CLEAN_USER_REQUIRED = ["user_id", "username", "gender"] + fx.CLEANED_USER_COUNTERS
_CLEAN_USER_FILTER = " AND ".join(f"{c} IS NOT NULL" for c in _CLEAN_USER_REQUIRED)
_CLEAN_USER_LIST = ", ".join(f"CAST({c} AS DOUBLE)" for c in fx.CLEANED_USER_COUNTERS)

BUILD_USER_PROFILES_CLEANED_SQL = f"""
WITH kept AS (SELECT * FROM viewers WHERE {_CLEAN_USER_FILTER}),
idx AS (SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS idx
        FROM kept GROUP BY gender),
size AS (SELECT count(*) - 1 AS n FROM idx)
SELECT k.user_id, k.username,
       list_concat(list_transform(range((SELECT n FROM size)),
                                  lambda j: CASE WHEN j = i.idx THEN 1.0 ELSE 0.0 END),
                   [{_CLEAN_USER_LIST}]) AS features
FROM kept k JOIN idx i USING (gender)
"""

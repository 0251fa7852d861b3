"""Near-duplicate texts by an inverted join over MinHash coordinates.

Each text is the set of its distinct five-word shingles.  Its signature
holds, per coordinate, the least of the set's values under that
coordinate's hash; two texts agree in a coordinate with a probability equal
to their similarity.  Texts are posted under each coordinate-value pair.

Similar texts agree in at least MATCHES coordinates, so a text with fewer
values that any other text shares is finished at once, and it is enough to
meet in one of a text's rarest ``COORDINATES - MATCHES + 1`` values (the
prefix).  Copies of one text form large groups in which most pairs are not
worth a look: each text is first compared with the best connected text of
its postings; afterwards only pairs from different components are joined.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.texts import U64, SpanHash, Words, owner, signed, text_chunks
from reelrank.session import work_path

SHINGLE_WORDS = 5
COORDINATES = 64
_SEEDS = np.random.default_rng(11).integers(0, 2**32, COORDINATES, dtype=np.uint32) | np.uint32(1)


def matches_needed(percent: int, missed: float = 1e-6) -> int:
    """Coordinates that texts of ``percent`` similarity share but for a chance of ``missed``."""
    p, total = percent / 100, 0.0
    for k in range(COORDINATES + 1):
        total += math.comb(COORDINATES, k) * p**k * (1 - p)**(COORDINATES - k)
        if total > missed:
            return max(1, k)
    return COORDINATES


def _shingles(data, offsets):
    """Sorted distinct shingle hashes of all texts, and each text's first one."""
    words = Words(data, offsets)
    spans, first = SpanHash(words.codes(lower=True)), words.first
    text = owner(first)
    hashes = spans.windows(SHINGLE_WORDS)
    at = np.arange(len(hashes))
    text = text[:len(hashes)]
    inside = at + SHINGLE_WORDS <= first[1:][text] if len(hashes) else np.zeros(0, bool)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    hashes = np.concatenate([hashes[inside], spans.of(first[short], first[short + 1])])
    text = np.concatenate([text[inside], short])
    # the text's number leads, so one sort orders every text's hashes
    keyed = np.unique((hashes >> U64(12)) | (text.astype(U64) << U64(52)))
    starts = np.append(np.searchsorted(keyed, np.arange(len(offsets) - 1, dtype=U64) << U64(52)), len(keyed))
    return keyed & U64((1 << 52) - 1), starts


def _signatures(batches):
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch.column(1)):
            hashes, starts = _shingles(data, offsets)
            size = np.diff(starts)
            filled = np.flatnonzero(size)
            signature = np.zeros((hi - lo, COORDINATES), np.uint32)
            digest = np.zeros(hi - lo, U64)
            if len(filled):
                low = (hashes >> U64(20)).astype(np.uint32) ^ hashes.astype(np.uint32)
                for k, seed in enumerate(_SEEDS):
                    value = low * seed
                    value ^= value >> np.uint32(15)
                    signature[filled, k] = np.minimum.reduceat(value * np.uint32(0x2C1B3C6D), starts[filled])
                digest[filled] = np.add.reduceat(hashes * (hashes | U64(1)), starts[filled])
            flat = pa.array(signature.view(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo), pa.array(size.astype(np.int64)), pa.array(signed(digest)),
                pa.ListArray.from_arrays(np.arange(hi - lo + 1, dtype=np.int32) * COORDINATES, flat)],
                names=["doc_id", "n_shingles", "digest", "signature"])


def _sets(batches):
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch.column(1)):
            hashes, starts = _shingles(data, offsets)
            raw = hashes.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo),
                pa.array([raw[8 * a:8 * b] for a, b in zip(starts[:-1], starts[1:])], pa.binary())],
                names=["doc_id", "shingles"])


def _elements(batches):
    for batch in batches:
        for doc, raw in zip(batch.column(0).to_numpy(False), batch.column(1)):
            hashes = np.frombuffer(raw.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), doc)), pa.array(hashes)],
                                             names=["doc_id", "shingle"])


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                at = np.searchsorted(y, x)
                at[at == len(y)] = 0
                both = int(np.count_nonzero(y[at] == x))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
                 .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    return with_sets.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _can_link(percent: int):
    """A bound on the shared shingles of a and b, from those no other text has."""
    shared = F.least(F.col("a_shared"), F.col("b_shared"))
    return shared * (100 + percent) >= percent * (F.col("a_size") + F.col("b_size"))


def near_duplicates(texts: DataFrame, percent: int = 85) -> DataFrame:
    """Group texts linked by a shingle similarity of at least ``percent``.

    ``texts`` needs doc_id (unique, not null) and text; other columns are
    ignored.  Words are split at ASCII white space with A-Z lower-cased; a
    text of one to four words has its whole sequence as its only shingle; a
    text without words is linked with nothing.  Returns doc_id, n_shingles,
    component_id (the least doc_id reachable over links) and kept (true for
    that least one).
    """
    spark = texts.sparkSession
    root = work_path(spark, "near-duplicates")
    texts = texts.select("doc_id", "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    signed_texts = stored(texts.mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, digest bigint, signature array<int>"), "signatures")
    # texts with equal sets are one class, represented by the least id
    classes = (signed_texts.filter("n_shingles > 0").groupBy("n_shingles", "digest")
               .agg(F.min(F.struct("doc_id", "signature")).alias("r")))
    classes = stored(classes.select("n_shingles", "digest", "r.*"), "classes")

    need = matches_needed(percent)
    together = Window.partitionBy("coordinate", "value")
    postings = classes.select("doc_id", F.posexplode("signature").alias("coordinate", "value"))
    postings = (postings.withColumn("held_by", F.count("*").over(together)).filter("held_by > 1"))
    shared = stored(postings, "shared-values")
    near = (shared.groupBy("doc_id").agg(F.count("*").alias("matched"), F.sum("held_by").alias("weight"))
            .filter(F.col("matched") >= need))
    sets = stored(texts.join(near.select("doc_id"), "doc_id", "left_semi")
                  .mapInArrow(_sets, "doc_id bigint, shingles binary"), "sets")

    own = (sets.mapInArrow(_elements, "doc_id bigint, shingle bigint").groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
           .groupBy("doc_id").agg(F.count("*").alias("own")))
    size = F.length("shingles") / 8
    members = stored(near.join(sets.select("doc_id", size.cast("bigint").alias("size")), "doc_id")
                     .join(own, "doc_id", "left")
                     .withColumn("common", F.col("size") - F.coalesce("own", F.lit(0)))
                     .filter(F.col("common") * 100 >= F.col("size") * percent), "members")

    # the prefix: values that nobody shares are the rarest and come first
    rarest = Window.partitionBy("doc_id").orderBy("held_by", "coordinate")
    key = F.col("coordinate").cast("bigint") * (1 << 32) + F.col("value")
    prefix = (shared.join(members.select("doc_id", "size", "common", "weight", "matched"), "doc_id")
              .withColumn("all_keys", F.collect_list(key).over(Window.partitionBy("doc_id")))
              .withColumn("place", F.row_number().over(rarest) + COORDINATES - F.col("matched"))
              .filter(F.col("place") <= COORDINATES - need + 1)
              .withColumn("keys", F.collect_list(key).over(Window.partitionBy("doc_id"))))
    first = together.orderBy(F.desc("weight"), "doc_id")
    prefix = stored(prefix.withColumn("hub", F.first(F.struct("doc_id", "size", "common")).over(first))
                    .select("coordinate", "value", "doc_id", "size", "common", "hub", "keys", "all_keys",
                            key.alias("key")), "prefix")

    to_hub = (prefix.filter("doc_id <> hub.doc_id")
              .select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"),
                      F.col("common").alias("a_shared"), F.col("hub.common").alias("b_shared"),
                      F.col("size").alias("a_size"), F.col("hub.size").alias("b_size"))
              .filter(_can_link(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
              .distinct())
    links = stored(_confirm(to_hub, sets, percent), "links-to-hubs")
    component = connected_components(links)

    placed = (prefix.join(component.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    placed = stored(placed.withColumn(
        "main", F.first("component").over(together.orderBy((F.col("doc_id") != F.col("hub.doc_id")), "doc_id"))),
        "placed")
    side = lambda df, s: df.select("key", *[
        F.col(c).alias(f"{s}{n}") for c, n in (("doc_id", ""), ("component", "_component"), ("common", "_shared"),
                                               ("size", "_size"), ("keys", "_keys"), ("all_keys", "_all_keys"))])
    # of two components in a posting, one is not the main one; a pair counts in its first common posting
    across = (side(placed.filter("component <> main"), "a").join(side(placed, "b"), "key")
              .filter("a_component <> b_component").filter(_can_link(percent))
              .filter(F.size(F.array_intersect("a_all_keys", "b_all_keys")) >= need)
              .filter(F.array_min(F.array_intersect("a_keys", "b_keys")) == F.col("key"))
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
              .join(to_hub, ["a", "b"], "left_anti"))
    links = stored(links.unionByName(_confirm(across, sets, percent)), "links")
    component = connected_components(links).withColumnRenamed("id", "doc_id")

    classes = (classes.select("n_shingles", "digest", "doc_id").join(component, "doc_id", "left")
               .select("n_shingles", "digest", F.coalesce("component", "doc_id").alias("component")))
    found = F.coalesce("component", "doc_id")
    return (signed_texts.select("doc_id", "n_shingles", "digest")
            .join(classes, ["n_shingles", "digest"], "left")
            .select("doc_id", "n_shingles", found.alias("component_id"), (found == F.col("doc_id")).alias("kept")))

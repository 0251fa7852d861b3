"""Text fingerprints that add up over paragraphs.

A fingerprint is a sum of wide vectors, one hashed from each paragraph, so
it does not depend on the order of paragraphs, and a paragraph is inserted
or deleted by adding or subtracting its vector.  It has two parts, all of
them sums modulo 2**60:

* EXACT_LANES sums of 59-bit paragraph hashes.  Equal multisets of
  paragraphs have equal sums; others differ but for an accident.
* LIKENESS_LANES numbers that hold three 20-bit counters each.  Every
  phrase of a paragraph adds the bits of its hash, so a counter is a random
  +1/-1 projection of the text, and the cosine of two texts' counters tells
  how much they share.

Everything is Spark SQL, row by row; only finding each text's successor
moves data.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_LANES = 4
LIKENESS_LANES = 20
#: With this seed, phrase ends are about 14 bytes apart in prose, digits and capitals alike.
_PHRASE_SEED = 25
_MODULUS = (1 << 60) - 1
_COUNTERS = 1 | 1 << 20 | 1 << 40
_COUNTER = (1 << 20) - 1


def _phrase_end() -> str:
    """A pattern for where phrases end: at a line end, or where the last two UTF-8 bytes are of chosen sets.

    The sets hold a third of ASCII each, chosen by hash.  Of other characters,
    every sixteenth ends a phrase, so any alphabet has some, with or without
    spaces.  An edit moves only the ends beside it.
    """
    def third(*place: int) -> str:
        return "".join(f"\\x{b:02x}" for b in range(128)
                       if b != 10 and zlib.crc32(bytes([_PHRASE_SEED, b, *place])) % 3 == 0)

    sixteenth = "".join(f"\\x{b:02x}" for b in range(0x81, 0xC0, 16))
    # E0 to EF begin characters of three bytes, which end a byte later
    return rf"\n|(?<=[{third()}][{third(0)}]|[\x80-\xdf][{sixteenth}])"


PHRASE_END = _phrase_end()


def _sum(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, x: (a + term(x)).bitwiseAND(F.lit(_MODULUS)))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``, an array of its sums.

    Its last element is the number of phrases.  A null text has no fingerprint.
    """
    # one character per byte
    raw = F.decode(F.col(text).cast("binary"), "ISO-8859-1")
    hashes = rows.withColumns({
        "_paragraphs": F.split(text, "\n"),
        "_phrases": F.transform(F.filter(F.transform(F.split(raw, PHRASE_END), F.trim), lambda p: p != ""),
                                lambda p: F.xxhash64(p))})
    exact = [_sum(F.col("_paragraphs"), lambda p, k=k: F.shiftrightunsigned(F.xxhash64(p, F.lit(k)), 5))
             for k in range(EXACT_LANES)]
    likeness = [_sum(F.col("_phrases"), lambda h, k=k: F.shiftright(h, k).bitwiseAND(F.lit(_COUNTERS)))
                for k in range(LIKENESS_LANES)]
    return (hashes.withColumn(name, F.concat(F.array(*exact), F.array(*likeness),
                                             F.array(F.size("_phrases").cast("bigint"))))
            .drop("_paragraphs", "_phrases"))


def as_text(print_: Column) -> Column:
    """The fingerprint's sums as hexadecimal digits."""
    return F.concat_ws("", F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), 15, "0")))


def _projection(print_: Column) -> Column:
    lanes = F.slice(print_, EXACT_LANES + 1, LIKENESS_LANES)
    counters = F.flatten(F.transform(lanes, lambda x: F.array(*[
        F.shiftright(x, s).bitwiseAND(F.lit(_COUNTER)) for s in (0, 20, 40)])))
    return F.transform(counters, lambda c: (2 * c - F.element_at(print_, -1)).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing shared) to 1 (equal texts), from the fingerprints alone."""
    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = _projection(a), _projection(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    return (F.when(F.slice(a, 1, EXACT_LANES) == F.slice(b, 1, EXACT_LANES), 1.0).when(size == 0, 0.0)
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(x, y) / size))))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the columns of the row with the next smaller key.

    After the smallest key comes the largest.  Rows are dealt into ranges of
    keys, one per shuffle partition; each range also gets the first row of
    the range below it, so no task sees more than its range.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # as many bounds, and then rows, as there are ranges
    bounds = rows.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges)], 10 * ranges)
                      ).first()[0] if ranges > 1 else []
    bounds = sorted(set(bounds or []))
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(key))) if bounds else F.lit(0)
    ranged = rows.withColumn("_range", part)
    tops = sorted(ranged.filter(F.col(key).isNotNull()).groupBy("_range").agg(F.max(key)).collect())
    guests = [(top, tops[(k + 1) % len(tops)][0]) for k, (_, top) in enumerate(tops)]
    guests = spark.createDataFrame(guests, f"_top {rows.schema[key].dataType.simpleString()}, _guest_in int")
    places = F.array(F.struct(F.lit(False).alias("guest"), F.col("_range").alias("range")),
                     F.struct(F.lit(True).alias("guest"), F.col("_guest_in").alias("range")))
    dealt = (ranged.join(F.broadcast(guests), ranged[key] == guests["_top"], "left")
             .withColumn("_place", F.explode(places)).filter("_place.range is not null"))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc_nulls_last(key))
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter("not _place.guest").drop("_range", "_top", "_guest_in", "_place"))

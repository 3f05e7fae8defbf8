"""Document fingerprints that follow edit distance: Order MinHash in column expressions.

Plain MinHash only sees which k-mers two texts share. Here every k-mer (a run of
WORDS words) is numbered by its occurrence, so repeats count, and each of SKETCHES
sketches keeps the ORDERED smallest of them in the order in which they stand in the
text. A sketch agrees between two texts only if they share these k-mers and their order.

Each numbered k-mer is hashed once. Sketch i orders them clockwise from mark i on the
circle of hash values, and all marks are sorted among the hashes in one go, so the
work per text is that of two sorts, whatever the number of sketches.

A word of more than LONG_WORD characters, as in scripts that write no spaces, counts as
the runs of RUN characters in it.

Everything is a DataFrame function; nothing is shuffled. Texts may be of any length, up to
2^26 words, and an empty table has no fingerprints. Null texts count as empty. A text with fewer than WORDS words has one k-mer, an empty text none, and all empty texts
are alike. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.stored import stored
from reelrank.operators.sizing import broadcast_if_small

WORDS = 2
SKETCHES = 64
ORDERED = 2
# Bits for a k-mer's place in the text; the rest of a long holds its hash.
PLACE_BITS = 26
HASH_BITS = 63 - PLACE_BITS
DIGITS = 4
LONG_WORD = 24
RUN = 3
ROWS_IN_RANGE = 3000
# Ids are cut at this many quantiles at most, and evenly between these.
QUANTILES = 1000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to ``value``, which is worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def positions(n: Column) -> Column:
    """0, 1, ..., n - 1; none for n = 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _packed(hashed: Column, place: Column) -> Column:
    """Hash and place in one long that sorts by hash."""
    return F.shiftleft(F.shiftrightunsigned(hashed, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(place.cast("long"))


def _kmers(words: Column) -> Column:
    """Sorted hashes of the k-mers of an array of words, each with its place."""
    def kmer(i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + j) for j in range(WORDS)))

    n = F.when(F.size(words) > 0, F.greatest(F.size(words) - (WORDS - 1), F.lit(1))).otherwise(0)
    return F.sort_array(F.transform(positions(n), lambda i: _packed(kmer(i), i)))


def _hash_of(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _place_of(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _numbered(kmers: Column) -> Column:
    """Hashes of (k-mer, occurrence), from k-mers sorted by hash and place."""
    n = F.size(kmers)
    first = F.filter(positions(n), lambda i: (i == 0) | (_hash_of(F.get(kmers, i)) != _hash_of(F.get(kmers, i - 1))))

    def occurrences(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda s, i: F.sequence(F.lit(0), F.coalesce(F.get(starts, i + 1), n) - s - 1)))

    return F.when(F.size(first) == n, F.transform(kmers, lambda k: _packed(F.xxhash64(_hash_of(k), F.lit(0)), _place_of(k)))
                  ).otherwise(F.zip_with(kmers, bind(first, occurrences),
                                         lambda k, o: _packed(F.xxhash64(_hash_of(k), o), _place_of(k))))


def _sketches(numbered: Column) -> Column:
    """Hex digits of every sketch, from the unsorted hashes of numbered k-mers."""
    mark = (1 << PLACE_BITS) - 1  # stands where a place would
    step = (1 << HASH_BITS) // SKETCHES
    marks = F.array(*(F.lit((i * step << PLACE_BITS) | mark).cast("long") for i in range(SKETCHES)))

    def tuples(ring: Column) -> Column:
        def sketch(at: Column) -> Column:
            def chosen(near: Column) -> Column:
                by_place = F.sort_array(F.transform(near, lambda x: F.shiftleft(_place_of(x), HASH_BITS).bitwiseOR(_hash_of(x))))
                return F.xxhash64(F.transform(by_place, lambda x: x.bitwiseAND(F.lit((1 << HASH_BITS) - 1))))

            near = [F.get(ring, at + 1 + i) for i in range(ORDERED)]
            # Other marks stand in between: look on as far as marks can reach.
            reach = F.sequence(at + 1, at + SKETCHES + F.least(F.size(numbered), F.lit(ORDERED)))
            beyond = F.filter(F.transform(reach, lambda i: F.get(ring, i)), lambda x: _place_of(x) != mark)
            clear = functools.reduce(operator.and_, (_place_of(x) != mark for x in near))
            return bind(F.when(clear, F.array(*near)).otherwise(F.slice(beyond, 1, ORDERED)), chosen)

        own = F.size(numbered) + SKETCHES
        found = F.filter(positions(own), lambda i: _place_of(F.get(ring, i)) == mark)
        return F.transform(found, lambda at: F.right(F.lpad(F.hex(sketch(at)), 16, "0"), F.lit(DIGITS)))

    def closed(line: Column) -> Column:
        """The sorted line, followed by its first part again."""
        return F.concat(line, F.slice(line, 1, SKETCHES + ORDERED))

    line = F.sort_array(F.concat(numbered, marks))
    return F.lower(F.array_join(bind(bind(line, closed), tuples), ""))


def _without_long_words(words: Column) -> Column:
    """The words, with long ones cut into overlapping runs of characters."""
    def runs(word: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(word) - (RUN - 1)), lambda i: F.substring(word, i, F.lit(RUN)))

    def is_long(word: Column) -> Column:
        return F.length(word) > LONG_WORD

    cut = F.flatten(F.transform(words, lambda w: F.when(is_long(w), runs(w)).otherwise(F.array(w))))
    return F.when(F.exists(words, is_long), cut).otherwise(words)


def fingerprint(text: Column) -> Column:
    """SKETCHES times DIGITS hexadecimal digits, one group for each sketch."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    return bind(bind(bind(bind(words, _without_long_words), _kmers), _numbered), _sketches)


def likeness(a: Column, b: Column) -> Column:
    """Share of sketches in which two fingerprints agree; null if one is null."""
    same = [(F.substring(a, 1 + i * DIGITS, DIGITS) == F.substring(b, 1 + i * DIGITS, DIGITS)).cast("int")
            for i in range(SKETCHES)]
    return sum(same[1:], same[0]) / F.lit(float(SKETCHES))


def id_range(docs: DataFrame, id_col: str) -> tuple[Column, Column]:
    """Part and range of an id, both ascending with it, so that a range has about ROWS_IN_RANGE rows.

    Parts lie between quantiles of the ids, so ids far from the rest leave the other parts even.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    n, cuts = docs.agg(F.count("*"), F.percentile_approx(id_col, shares, 10 * QUANTILES)).first()
    cuts = sorted(set((cuts or [0])[::max(1, min(QUANTILES, QUANTILES * ROWS_IN_RANGE // max(n, 1)))]))
    pieces = -(-n // (QUANTILES * ROWS_IN_RANGE)) or 1
    bounds, at = F.array(*(F.lit(c).cast("double") for c in cuts)), F.col(id_col).cast("double")
    part = F.size(F.filter(bounds, lambda b: b <= at))
    low, high = F.get(bounds, part - 1), F.get(bounds, part)
    piece = F.coalesce(F.floor((at - low) / (high - low) * pieces), F.lit(0)) if pieces > 1 else F.lit(0)
    return part, piece.cast("long")


def with_next(docs: DataFrame, id_col: str, text_col: str, fingerprint_col: str = "fingerprint") -> DataFrame:
    """Texts with their fingerprints and, as ``next_...``, both of the row with the next smaller id.

    After the smallest id comes the largest. Ids are unique integers. They are cut into
    ranges (see ``id_range``), each put in order by one task, and the row that
    opens a range also goes to the range above it. So each text is shuffled once.
    """
    part, piece = id_range(docs, id_col)
    ranged = docs.select(part.alias("_part"), piece.alias("_piece"), id_col, text_col)
    tops = stored(ranged.groupBy("_part", "_piece").agg(F.max(id_col).alias("_top")), "tops")
    # There are few parts, so one task can put these in order.
    parts = tops.groupBy("_part").agg(F.max("_top").alias("_last"))
    highest = parts.agg(F.max("_last")).first()[0]
    parts = parts.select("_part", F.coalesce(F.lag("_last").over(Window.orderBy("_part")), F.lit(highest)).alias("_before"))
    below = F.lag("_top").over(Window.partitionBy("_part").orderBy("_piece"))
    seams = tops.withColumn("_below", below).join(F.broadcast(parts), "_part")
    seams = stored(seams.select(F.col("_part").alias("_to_part"), F.col("_piece").alias("_to_piece"),
                                F.coalesce("_below", "_before").alias("_donor")), "seams")
    guests = (ranged.join(broadcast_if_small(seams, seams.count()), F.col(id_col) == F.col("_donor"))
              .select(F.col("_to_part").alias("_part"), F.col("_to_piece").alias("_piece"), id_col, text_col, F.lit(True).alias("_guest")))
    both = ranged.withColumn("_guest", F.lit(False)).unionByName(guests).repartition("_part", "_piece")
    both = both.withColumn(fingerprint_col, fingerprint(F.col(text_col)))
    order = Window.partitionBy("_part", "_piece").orderBy("_guest", F.desc(id_col))
    joined = both.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in (text_col, fingerprint_col)))
    return joined.where(~F.col("_guest")).drop("_guest", "_part", "_piece")

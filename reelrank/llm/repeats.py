"""Removes every passage of a given length that also stands anywhere else.

Equal passages must meet before they can be compared. Each run of ANCHOR bytes has a hash,
and a passage belongs to the lowest hash within it, so equal passages belong to the same one.
Neighbouring passages with the same run as their lowest form a piece of text. Then:

1. A hash with one piece in all texts has no repeats; most text goes no further.
2. Pieces that are copies of one another are repeats as a whole; one of them stands for all.
3. Different pieces of the same hash go to the same shard. A suffix array, built by induced
   sorting, puts equal passages side by side, and permuted common prefixes tell their length.
4. A hash with more than HOT_BYTES of different pieces has these cut again by longer runs,
   up to whole passages. So no shard outgrows its task, and nothing is left out.

Passages are judged on the texts as given and never reach from one text into another. Null
texts count as empty. Ids are unique; rows that repeat one are copies of each other. Rows
without an id are kept whole and not compared. An empty table gives an empty result. Texts
of any length are cut in blocks of BLOCK bytes. Other columns are ignored.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.stored import stored
from reelrank.llm.suffix_array import common_prefixes, suffix_array

PASSAGE = 200
BLOCK = 400_000
SHARD_BYTES = 250_000
HOT_BYTES = 1_000_000
FACTOR = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
PIECES = "id {id}, at long, size int, anchor long, print long"


@functools.lru_cache(maxsize=4)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))
                 for base in (FACTOR, pow(FACTOR, -1, 2 ** 64)))


def cut(texts: list[bytes], passage: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of the texts put end to end: the text's number, the piece's start and size, and the lowest hash."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    up, down = powers(max(2 * BLOCK, 1 << len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * up[:len(data)], dtype=np.uint64))
    hashes = (sums[anchor:] - sums[:-anchor]) * down[:max(0, len(sums) - anchor)]
    hashes ^= hashes >> np.uint64(31)
    hashes *= MIX
    hashes ^= hashes >> np.uint64(32)
    # The place of a hash takes the last bits, so that the first of equal ones is the lowest.
    place = np.uint64((1 << len(data).bit_length()) - 1)
    low = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
    reach, wanted = 1, passage - anchor + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    # Passages that start in a text also end there.
    change = np.zeros(len(data) + 1, np.int32)
    long = sizes >= passage
    np.add.at(change, (ends - sizes)[long], 1)
    np.add.at(change, (ends - passage + 1)[long], -1)
    within = np.cumsum(change)[:len(low)] > 0
    opens = np.append(True, low[1:] != low[:-1])[:len(low)]
    opens[(ends - sizes)[long]] = True
    opens |= ~within
    bounds = np.append(np.flatnonzero(opens), len(low))
    start, stop = bounds[:-1], bounds[1:]
    kept = within[start]
    start, stop = start[kept], stop[kept]
    return np.searchsorted(ends, start, side="right"), start, stop - start - 1 + passage, hashes[low[start] & place].view(np.int64)


def pieces(texts: DataFrame, passage: int, anchor: int) -> DataFrame:
    """Every piece of (id, base, body): where it lies in the text, its lowest hash and its fingerprint."""
    def run(batches):
        for batch in batches:
            held, size = [], 0
            bases = batch.column(1).to_pylist()
            for row, body in enumerate(batch.column(2)):
                body = body.as_py()
                for at in range(0, max(1, len(body) - passage + 1), BLOCK):
                    part = body[at:at + BLOCK + passage - 1]
                    if len(part) >= passage:
                        held.append((row, bases[row] + at, part))
                        size += len(part)
                    if size >= BLOCK:
                        yield found(batch, held)
                        held, size = [], 0
            if held:
                yield found(batch, held)

    def found(batch, held):
        rows, bases, parts = zip(*held)
        text, start, size, low = cut(list(parts), passage, anchor)
        data, digest = memoryview(b"".join(parts)), xxhash.xxh3_64_intdigest
        prints = [digest(data[a:b]) for a, b in zip(start.tolist(), (start + size).tolist())]
        first = np.cumsum([0, *map(len, parts[:-1])])
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.array(rows)[text])), pa.array(np.array(bases)[text] + start - first[text]),
             pa.array(size.astype(np.int32)), pa.array(low), pa.array(np.array(prints, np.uint64).view(np.int64))],
            names=["id", "at", "size", "anchor", "print"])

    return texts.mapInArrow(run, PIECES.format(id=texts.schema["id"].dataType.simpleString()))


def repeated_runs(bodies: list[bytes], passage: int) -> list[tuple[int, int, int]]:
    """Stretches (body, start, stop) covered by passages that stand more than once in the bodies."""
    parts = [part for body in bodies for part in (np.frombuffer(body, np.uint8).astype(np.int64) + 2, [1])]
    text = np.concatenate([*parts, [0]]).astype(np.int64)
    order = suffix_array(text)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    sizes = np.array([len(body) + 1 for body in bodies])
    ends = np.cumsum(sizes)
    body = np.append(np.repeat(np.arange(len(bodies)), sizes), len(bodies) - 1)
    equal = (common_prefixes(text, before) >= passage) & (np.arange(len(text)) + passage < ends[body])
    starts = equal.copy()
    starts[before[equal]] = True
    starts = np.flatnonzero(starts)
    if not len(starts):
        return []
    new = np.append(True, (np.diff(starts) > 1) | (np.diff(body[starts]) > 0))
    first, last = starts[new], starts[np.append(new[1:], True)]
    offset = (ends - sizes)[body[first]]
    return list(zip(body[first].tolist(), (first - offset).tolist(), (last - offset + passage).tolist()))


def repeated(texts: DataFrame, passage: int, anchors: list[int]) -> DataFrame:
    """Stretches (id, start, stop) of (id, base, body) that are repeated anywhere in them."""
    spark, id_type = texts.sparkSession, texts.schema["id"].dataType.simpleString()
    every = pieces(texts, passage, anchors[0])
    shared = every.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("print") == F.max("print")).alias("alike")).where("n > 1")
    shared = stored(shared.select("anchor", "alike"), "anchors")
    met = stored(every.join(shared, "anchor"), "pieces")
    differing = met.where("not alike").groupBy("anchor", "print").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "at", "size")).alias("one"))
    differing = stored(differing.select("anchor", "print", "n", "one.*"), "differing")
    copies = differing.where("n > 1").select("anchor", "print")
    whole = [met.where("alike"), met.where("not alike").join(copies, ["anchor", "print"])]
    spans = [part.select("id", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("stop")) for part in whole]

    weight = differing.groupBy("anchor").agg(F.sum("size").alias("bytes"))
    hot = stored(weight.where((F.col("bytes") > HOT_BYTES) & F.lit(len(anchors) > 1)).select("anchor"), "hot_anchors")
    shards = max(1, (differing.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES)

    def bodies(asked: DataFrame) -> DataFrame:
        """The pieces' bytes, cut out of their texts. Where texts overlap, only one holds all of a piece."""
        asked = asked.groupBy("id").agg(F.collect_list(F.struct("at", "size", "anchor", "n")).alias("asked"))
        inside = F.filter("asked", lambda p: (p["at"] >= F.col("base")) & (p["at"] + p["size"] <= F.col("base") + F.octet_length("body")))
        taken = F.transform(inside, lambda p: F.struct(p["at"].alias("at"), p["anchor"].alias("anchor"), p["n"].alias("n"), F.substring(
            F.col("body"), (p["at"] - F.col("base") + 1).cast("int"), p["size"]).alias("body")))
        return texts.join(asked, "id").select("id", F.explode(taken).alias("p")).select("id", "p.*")

    def compare(table: pa.Table) -> pa.Table:
        ids, at, alone = table["id"].combine_chunks(), table["at"].to_numpy(), table["n"].to_numpy() == 1
        found = [run for run in repeated_runs(table["body"].to_pylist(), passage) if alone[run[0]]]
        rows, start, stop = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"id": ids.take(pa.array(rows)), "start": at[rows] + start, "stop": at[rows] + stop})

    cool = bodies(differing.join(hot, "anchor", "left_anti"))
    cool = cool.select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), "id", "at", "n", "body")
    spans.append(cool.groupBy("shard").applyInArrow(compare, f"id {id_type}, start long, stop long"))
    if hot.take(1):
        again = bodies(differing.join(hot, "anchor")).select("id", F.col("at").alias("base"), "body")
        spans.append(repeated(stored(again, "hot_pieces"), passage, anchors[1:]))
    return functools.reduce(DataFrame.unionByName, spans)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE) -> DataFrame:
    """Per row: ``n_bytes`` of the text, the ``removed`` stretches (start, stop) in bytes, and the bytes ``kept``."""
    texts = docs.select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("base"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("body"))
    anchors = [max(1, passage // 3), max(1, 2 * passage // 3), passage]
    spans = repeated(texts.where("id is not null"), passage, anchors)
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    def remove(batches):
        for batch in batches:
            found = []
            for body, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                body, removed, kept, at = body.as_py(), [], [], 0
                for span in spans or ():
                    if removed and span["start"] <= removed[-1]["stop"]:
                        removed[-1]["stop"] = max(removed[-1]["stop"], span["stop"])
                    else:
                        removed.append(span)
                for span in removed:
                    kept.append(body[at:span["start"]])
                    at = span["stop"]
                found.append((len(body), removed, b"".join([*kept, body[at:]])))
            sizes, removed, kept = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span_type), pa.array(kept, pa.binary())],
                names=[id_col, "n_bytes", "removed", "kept"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"
    return texts.join(spans, "id", "left").select("id", "body", "spans").mapInArrow(remove, schema)

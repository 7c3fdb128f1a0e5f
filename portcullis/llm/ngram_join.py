"""Near-duplicate texts: all pairs whose sets of word n-grams are alike enough.

The texts' n-gram sets are the rows of a sparse 0/1 matrix, the n-grams its
columns.  The product of the matrix with its transpose holds the overlap of
each pair of rows.  The product is computed column by column, in blocks that
Spark's shuffle deals out, and only where a pair can still reach the bound:

* Equal sets are one row, so exact copies cost nothing beyond the first.
* Columns are ordered from rare to frequent.  Two sets of sizes m and n with a
  Jaccard similarity of at least t overlap in t / (1 + t) * (m + n) columns,
  so they must meet within the first n - ceil(t * n) + 1 columns of each.
  Later columns, where passages common to many texts stand, are never joined.
* All sets follow the same order of columns.  So where two sets first meet,
  the members from there on bound their overlap, and pairs that meet too late
  are not formed.  This spares texts that merely share a common passage.
* Overlaps within those columns are counted per pair.  With the most that the
  columns after the last one counted can add, pairs that stay below the bound
  are discarded.
* Each set has a sketch of at least two bits per member, the parities of its
  members in as many places.  Two sketches differ in no more bits than their sets do in members,
  so pairs whose sketches differ too much are discarded as well.  The full
  sets of the others are compared.

Groups of near copies would fill whole columns with pairs.  So each row is
first compared with one partner only, the smallest row that shares a column
with it, and in crowded columns with a few random ones; all pairs are then
formed only between rows that are not yet connected.  Of these, each row's
likeliest partners are compared first, and then what is still unconnected.
The links found this way connect the same rows as all links would.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from portcullis.llm.linked import components
from portcullis.llm.tally import Tally, collect_slices
from portcullis.llm.words import mix, ngrams, pieces
from portcullis.operators.iterate import materialize, release

#: Sets a task remembers to spare repeated texts the shuffle, which drops them in any case.
MOST_SEEN = 1_000_000
#: Sets in a column from which on neighbours are compared before all pairs are.
CROWD = 16
#: Random orders in which crowded columns are put; a set gets about as many partners.
ORDERS = 6
#: 64-bit words in the sketch of a small set; larger sets have a power of two times as many.
SKETCH_WORDS = 8
#: Pairs whose texts are unpacked together.
PAIRS_AT_ONCE = 64
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SALT = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and the sorted hashes of its distinct word n-grams.

    A text with fewer than ``n`` words has its whole sequence as its only
    n-gram; one without words has none.
    """
    for piece in pieces(texts):
        hashes, rows = ngrams(piece, n)
        ends = np.searchsorted(rows, np.arange(piece.last - piece.first + 1))
        for row in range(piece.last - piece.first):
            found = hashes[ends[row]:ends[row + 1]]
            if len(found):
                found = np.unique(found)
            elif piece.bounds[row] < piece.bounds[row + 1]:
                words = piece.words[piece.bounds[row]:piece.bounds[row + 1]]
                total = np.uint64(0)
                for word in words[:, None]:
                    total = mix(total + word * SALT + np.uint64(len(words)))
                found = total
            yield piece.first + row, found


def set_id(shingles: np.ndarray) -> int:
    """A 63-bit name of a set, whatever the order of its members."""
    if not len(shingles):
        return 0
    return int(mix(np.add.reduce(mix(shingles ^ SALT), keepdims=True))[0] >> np.uint64(1)) or 1


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each place of a table with two to four times as many places, or 512, whether an odd number of members falls there."""
    places = 64 * SKETCH_WORDS
    while places < 2 * len(shingles):
        places *= 2
    odd = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of each job that ends, as its result is a written table."""
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def prefix_length(size, percent: int):
    """How many of a set's rarest members every similar set must touch."""
    return size - -(-percent * size // 100) + 1


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = 5, percent: int = 75,
                    frequency_bits: int = 22) -> DataFrame:
    """Group documents that a chain of similar n-gram sets connects.

    Two documents are linked when 100 * |A and B| >= ``percent`` * |A or B|
    for their sets of distinct ``n``-word shingles (words end at ASCII white
    space; A-Z count as a-z).  Returns one row per input row with the columns
    ``key``, ``n_shingles`` and ``component_id``, the smallest key of the
    connected documents.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Repeated rows and keys each keep their own row; a null key is never
    another row's ``component_id``.  Other columns are ignored, whatever their names.

    ``frequency_bits`` sets the size of the table (2 ** bits counts) by which
    shingles are ordered from rare to frequent.  Any order gives the same
    result; a larger table tells frequent passages apart in larger corpora.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    with _short_lived_shuffles(docs.sparkSession):
        sizes, frequency = _summary(docs, n, frequency_bits)
        groups = _groups(docs, sizes, frequency, n, percent, frequency_bits)

    named = (sizes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = named.where("node <> 0").groupBy("root").agg(F.min("key").alias("smallest"))
    return (named.join(smallest, "root", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("node") == 0, F.col("key")).otherwise(F.col("smallest")).alias("component_id")))


def _summary(docs: DataFrame, n: int, bits: int) -> tuple[DataFrame, np.ndarray]:
    """Each row's set (``key``, ``n_shingles``, ``node``, ``digest``, ``sketch``), and how many members fall in each place of a table."""
    schema = pa.schema([("key", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("digest", pa.int64()),
                        ("sketch", pa.list_(pa.int64())), ("slot", pa.int32()), ("counts", pa.binary())])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(1 << bits)
        for batch in batches:
            sizes, nodes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            sketches = [np.zeros(0, np.int64)] * len(batch)
            for row, found in shingle_sets(batch["text"], n):
                sizes[row], nodes[row], sketches[row] = len(found), set_id(found), sketch(found)
                tally.add(_bucket(found, bits))
            yield pa.RecordBatch.from_arrays(
                [batch["key"].cast(pa.int64()), pa.array(sizes), pa.array(nodes), batch["digest"], pa.array(sketches, pa.list_(pa.int64())),
                 pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())], schema=schema)
        for slot, counts in tally.slices():
            yield pa.RecordBatch.from_pylist([{"slot": slot, "counts": counts}], schema=schema)

    summary = materialize(docs.mapInArrow(summarise, "key long, n_shingles long, node long, digest long, sketch array<long>, slot int, counts binary"), "shingles")
    counts = collect_slices(summary.where("slot is not null"), 1 << bits)
    frequency = np.minimum(counts, (1 << 32) - 1, out=counts).astype(np.uint32)
    return summary.where("slot is null").select("key", "n_shingles", "node", "digest", "sketch"), frequency


def _groups(docs: DataFrame, sizes: DataFrame, frequency: np.ndarray, n: int, percent: int, bits: int) -> DataFrame:
    """The connected sets: ``node`` and the smallest it is connected with, ``root``."""
    table = docs.sparkSession.sparkContext.broadcast(frequency)
    shared = materialize(_shared_columns(docs, n, percent, bits, table), "columns")
    table.unpersist()
    groups = components(_similar(_first_partners(shared, percent), docs, sizes, n, percent))

    def connect(pairs: DataFrame) -> DataFrame:
        stars = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
        return components(_similar(pairs, docs, sizes, n, percent).unionByName(stars))

    groups = connect(_neighbours_in_crowds(shared, groups, percent))
    rest = materialize(_pairs_between(shared, groups, percent), "candidates")
    groups = connect(_likeliest(rest))
    groups = connect(_between_groups(rest, groups))
    release(rest)
    release(shared)
    return groups


def _shared_columns(docs: DataFrame, n: int, percent: int, bits: int, table) -> DataFrame:
    """Prefix members that at least two different sets have: ``shingle``, ``node``, ``size``, ``place`` in the set's order."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = table.value
        seen: set[int] = set()
        for batch in batches:
            members, nodes, sizes, places = [], [], [], []
            for _, found in shingle_sets(batch["text"], n):
                name = set_id(found)
                if not name or name in seen:
                    continue
                if len(seen) < MOST_SEEN:
                    seen.add(name)
                order = np.argsort(frequency[_bucket(found, bits)], kind="stable")
                kept = found[order[:prefix_length(len(found), percent)]]
                members.append(kept)
                nodes.append(np.full(len(kept), name))
                sizes.append(np.full(len(kept), len(found), np.int32))
                places.append(np.arange(len(kept), dtype=np.int32))
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(members).view(np.int64)), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places))],
                                                     ["shingle", "node", "size", "place"])

    entries = docs.select("text").mapInArrow(prefixes, "shingle long, node long, size int, place int")
    column = Window.partitionBy("shingle")
    return (entries.withColumn("least", F.min(F.struct("node", "size", "place")).over(column)).withColumn("most", F.max("node").over(column))
            .where("least.node < most").select("shingle", "node", "size", "place", "least").distinct())


def _can_reach(overlap: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether sets of two sizes are similar if they overlap in ``overlap`` members."""
    return overlap.cast("long") * (100 + percent) >= percent * (size.cast("long") + other)


def _first_partners(shared: DataFrame, percent: int) -> DataFrame:
    """For each set, the set it meets most often as the smallest of a column, if the two can be similar."""
    met = (shared.where("least.node < node").groupBy("node", "size", F.col("least.node").alias("least"), F.col("least.size").alias("least_size"))
           .agg(F.count("*").alias("met"), F.max("place").alias("last"), F.max("least.place").alias("least_last")))
    later = F.least(F.col("size") - F.col("last"), F.col("least_size") - F.col("least_last")) - 1
    best = (met.where(_can_reach(F.col("met") + later, F.col("size"), F.col("least_size"), percent))
            .groupBy("node").agg(F.max_by("least", F.struct("met", "least")).alias("b")))
    return best.select(F.col("node").alias("a"), "b")


def _mixed_columns(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The columns in which sets of different groups meet, with each set's group."""
    rows = (shared.join(groups, "node", "left")
            .select("shingle", "node", "size", "place", F.coalesce("root", "node").alias("root")))
    column = Window.partitionBy("shingle")
    return (rows.withColumn("low", F.min("root").over(column)).withColumn("high", F.max("root").over(column))
            .where("low < high").drop("low", "high"))


def _neighbours_in_crowds(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """A few partners from other groups for each set that stands in crowded columns.

    Each crowded column is put in one of a few random orders, and neighbours
    become pairs: one pair per row at most, however crowded the column, and
    mostly the same pairs in columns that hold the same sets in the same order.
    """
    column = Window.partitionBy("shingle")
    order = column.orderBy(F.xxhash64("node", F.pmod("shingle", F.lit(ORDERS))), "node")
    near = (_mixed_columns(shared, groups).withColumn("crowd", F.count("*").over(column)).where(F.col("crowd") >= CROWD)
            .withColumn("next", F.lag(F.struct("node", "size", "place", "root")).over(order)))
    return (near.where((F.col("next.root") != F.col("root"))
                       & _can_reach(F.least(F.col("size") - F.col("place"), F.col("next.size") - F.col("next.place")), F.col("size"), F.col("next.size"), percent))
            .select(F.greatest("node", "next.node").alias("a"), F.least("node", "next.node").alias("b")).distinct())


def _pairs_between(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that can still reach the bound."""
    rows = materialize(_mixed_columns(shared, groups), "columns")
    left, right = (rows.select(*(F.col(c).alias(c + side) for c in ("shingle", "node", "size", "place", "root"))) for side in "ab")
    from_here = F.least(F.col("sizea") - F.col("placea"), F.col("sizeb") - F.col("placeb"))
    later = F.least(F.col("sizea") - F.col("lasta"), F.col("sizeb") - F.col("lastb")) - 1
    return (left.join(right, (left["shinglea"] == right["shingleb"]) & (F.col("nodea") > F.col("nodeb")) & (F.col("roota") != F.col("rootb"))
                      & _can_reach(from_here, F.col("sizea"), F.col("sizeb"), percent))
            .groupBy("nodea", "nodeb", "sizea", "sizeb").agg(F.count("*").alias("met"), F.max("placea").alias("lasta"), F.max("placeb").alias("lastb"))
            .where(_can_reach(F.col("met") + later, F.col("sizea"), F.col("sizeb"), percent))
            .select(F.col("nodea").alias("a"), F.col("nodeb").alias("b"), ((F.col("met") + later) / (F.col("sizea") + F.col("sizeb"))).alias("most")))


def _likeliest(candidates: DataFrame) -> DataFrame:
    """For each set, the larger and the smaller partner that it may overlap most."""
    return (candidates.groupBy("a").agg(F.max_by("b", F.struct("most", "b")).alias("b"))
            .unionByName(candidates.groupBy("b").agg(F.max_by("a", F.struct("most", "a")).alias("a"))).distinct())


def _between_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """The candidates whose two sets are not connected yet."""
    for side in ("a", "b"):
        candidates = candidates.join(groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    return candidates.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _texts_of(docs: DataFrame, wanted: DataFrame, bits: int = 22) -> DataFrame:
    """A compressed text for each ``digest`` of ``wanted``: ``digest``, ``packed``.

    A table of ``2 ** bits`` places keeps most other texts out of the shuffle.
    """

    place = F.shiftrightunsigned("digest", 64 - bits) + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(1 << bits >> 3, np.uint8)
    for row in parts.collect():
        table[(row.part - 1) * len(row.bits):][:len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    marked = docs.sparkSession.sparkContext.broadcast(table)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen, compressor = marked.value, set(), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            at = (batch["digest"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
            digests, packed = [], []
            for row in np.flatnonzero(marks[at >> 3] >> (at & 7).astype(np.uint8) & 1):
                digest = batch["digest"][row].as_py()
                if digest not in seen and batch["text"][row].is_valid:
                    if len(seen) < MOST_SEEN:
                        seen.add(digest)
                    digests.append(digest)
                    packed.append(compressor.compress(batch["text"][row].as_buffer()))
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(packed, pa.binary())], ["digest", "packed"])

    return docs.select("text", "digest").mapInArrow(pack, "digest long, packed binary").dropDuplicates(["digest"])


def _sketches_allow(percent: int) -> Column:
    """Whether the sketches of sets ``a`` and ``b`` differ in no more bits than similar sets may differ in members.

    A sketch twice as long as the other is folded first.  Where the lengths differ more, the pair is allowed.
    """
    def exclusive(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))

    one, other = F.col("sketch_a"), F.col("sketch_b")
    length = F.least(F.size(one), F.size(other))
    folded = [F.when(F.size(x) > length, exclusive(F.slice(x, 1, length), F.slice(x, length + 1, length))).otherwise(x) for x in (one, other)]
    differ = F.aggregate(exclusive(*folded), F.lit(0), lambda total, bits: total + F.bit_count(bits))
    within = differ.cast("long") * (100 + percent) <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    return (F.greatest(F.size(one), F.size(other)) > 2 * length) | within


def _similar(pairs: DataFrame, docs: DataFrame, sizes: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose whole sets reach the bound."""
    pairs = materialize(pairs, "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize(sizes.join(nodes, "node", "left_semi").select("node", "n_shingles", "digest", "sketch").dropDuplicates(["node"]), "sets")
    named = pairs
    for side in ("a", "b"):
        named = named.join(sets.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n_shingles", "digest", "sketch"))), side)
    close = materialize(named.where(_sketches_allow(percent)).select("a", "b", "digest_a", "digest_b"), "close")
    texts = _texts_of(docs, close.select(F.explode(F.array("digest_a", "digest_b")).alias("digest")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for start in range(0, len(batch), PAIRS_AT_ONCE):
                part = batch.slice(start, PAIRS_AT_ONCE)
                sides = (shingle_sets(pa.array([unpack(x.as_buffer()) for x in part[side]], pa.binary()), n) for side in ("one", "other"))
                keep = []
                for (_, x), (_, y) in zip(*sides):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Both joins read the same shuffle of texts.
    one, other = (texts.select(F.col("digest").alias(f"digest_{side}"), F.col("packed").alias(name)) for side, name in (("a", "one"), ("b", "other")))
    joined = close.join(one, "digest_a").join(other, "digest_b")
    found = materialize(joined.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long"), "links")
    for done in (close, sets, pairs):
        release(done)
    return found

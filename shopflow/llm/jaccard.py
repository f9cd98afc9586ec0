"""Exact Jaccard join of texts on word shingles, for classes of near copies.

Two texts link when their sets of shingles share at least ``percent`` of their
union.  No link between different texts is lost, and at no point does a group
of texts meet in all pairs:

1. *Equal sets* are one set; only their number of members differs.
2. *Index lists, skipped by position.*  Sets that link must share one of the
   first few elements of each, in any order of the elements that all sets
   agree on.  Elements that only one set holds come first here; they link to
   nothing, so a set whose first positions they fill is skipped outright, and
   so are the lists of all elements behind those positions.
3. *Answers from a similar set.*  Sets that share most of their lists form a
   family.  Each is described by what it differs in from the family's centre,
   a set of the elements that most of them hold.  Two sets differ in exactly
   those elements that only one of the two descriptions has.  So sets near the
   centre link without being compared, and others are compared only if they
   differ from it in the same, mostly rare elements.
4. *What is left* gets lists of its own, over all elements that sets not yet
   linked share, rarest first, and two sets meet only if enough lies behind
   their positions in a list.

Whether other sets hold an element must be known for part of the elements
only, those with the smallest hashes, which keeps the index a fraction of the
text.  Elements are 63-bit hashes of shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from shopflow.llm.components import components
from shopflow.llm.words import SPACED, mix, ngrams, words
from shopflow.session import job_folder

SHINGLE_WORDS = 5
PERCENT = 80
CENTRE_SETS = 15  # about so many sets of a family say what its centre is
FILTER_BITS = 1 << 24  # of the filter that keeps texts without candidates out of the comparison; 2 MB at any input size


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for chunk in words(column, SPACED):
        grams = ngrams(chunk.hashes, size) >> np.uint64(1)
        for a, b in zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist()):
            if a == b:
                yield np.empty(0, np.uint64)
            elif b - a < size:
                yield ngrams(chunk.hashes[a:b], b - a) >> np.uint64(1)
            else:
                yield np.unique(grams[a: b - size + 1])


def _set_id(elements: np.ndarray) -> int:
    return int(mix(elements + np.uint64(len(elements))).sum(dtype=np.uint64).astype(np.int64))


def _first(n: int, percent: int) -> int:
    """Positions of which two linked sets share an element at least."""
    return n - -(-percent * n // 100) + 1


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.empty(0, np.uint64)]).astype(np.int64)))


def _index(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, set_id, n, n_known and the elements to index: all below a common limit, and at least the first positions."""
    limit = np.uint64(min(2**63 - 1, int(1.7 * (100 - percent) / 100 * 2**63)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, known, kept = [], [], [], []
            for s in _sets(batch.column(1), size):
                below = int(np.searchsorted(s, limit))
                ids.append(_set_id(s))
                sizes.append(len(s))
                known.append(below)
                kept.append(s[: max(below, _first(len(s), percent))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(known, pa.int32()), _lists(kept)], names=["doc_id", "set_id", "n", "n_known", "elements"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, set_id bigint, n int, n_known int, elements array<bigint>").withColumn("limit", F.lit(int(limit)))


def _filter_of(wanted: DataFrame) -> Broadcast:
    """The packed bits, at a set_id modulo FILTER_BITS, of the sets in ``wanted``."""
    bit = F.pmod("set_id", F.lit(FILTER_BITS)) + 1  # bitmap functions number bits from 1
    parts = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(FILTER_BITS, np.uint8)
    for part, found in parts.collect():  # at most FILTER_BITS / 32768 rows of 4 KB
        bits[(part - 1) * 32768: part * 32768] = np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little")
    return wanted.sparkSession.sparkContext.broadcast(np.packbits(bits))


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """set_id and all elements of at least the sets in ``wanted``, one row each."""
    shared = _filter_of(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit = np.unpackbits(shared.value)
        for batch in batches:
            found = [(i, s) for s in _sets(batch.column(0), size) if len(s) and hit[(i := _set_id(s)) % FILTER_BITS]]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), _lists([s for _, s in found])], names=["set_id", "elements"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "set_id bigint, elements array<bigint>")
    return found.groupBy("set_id").agg(F.first("elements").alias("elements"))


def _only(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``sets`` for the sets in ``wanted``, and few others, found without moving any."""
    shared = _filter_of(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(hit[batch.column(0).to_numpy() % FILTER_BITS]))

    return sets.select("set_id", "elements").mapInArrow(run, "set_id bigint, elements array<bigint>")


def _compared(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Pairs (a, b) with the sizes of their intersection and union."""
    sets = _only(full, pairs.select(F.explode(F.array("a", "b")).alias("set_id")))
    left = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("elements").alias("of_a")), "a")
    both = left.join(sets.select(F.col("set_id").alias("b"), F.col("elements").alias("of_b")), "b")
    common = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return common.select("a", "b", "common", (F.col("total") - F.col("common")).alias("either"))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    The component is the smallest doc_id that links lead to, the row's own
    included.  Null and empty texts have no shingles and link with nothing.
    Words stand between white space; A-Z count as a-z.  Rows that repeat form
    a component; rows without a doc_id count as links but never name one.
    doc_ids are whole numbers.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "jaccard")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    index = stored(_index(docs, shingle_words, percent), "index")
    sizes = index.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("n_known").alias("n_known"), F.first("limit").alias("limit"))
    lists = stored(_lists_of_candidates(index, sizes, percent), "lists")

    # each set goes to the family that leads most of its lists
    leaders = lists.groupBy("element").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("other")).filter("leader <> other").select("element", "leader")
    families = stored(lists.join(leaders, "element").groupBy("set_id").agg(F.mode("leader", True).alias("family")), "families")
    members = families.join(families.groupBy("family").agg(F.count("*").alias("size")), "family")
    full = stored(_full_sets(docs, families, shingle_words).join(members, "set_id"), "sets")
    placed = stored(_differences(full, percent), "placed")
    certain = stored(_certain_links(placed), "certain")
    near = stored(_linked_by_differences(placed, certain, percent), "near")
    links = certain.select("a", "b").unionAll(near)
    roots = stored(components(links), "roots")

    # what is left between families, and of sets that differ much from their family's centre
    known = lists.select("element", "set_id").join(placed.drop("difference").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "set_id")
    settled = (F.min("root") == F.max("root")) | ((F.min("family") == F.max("family")) & F.every("close"))
    mixed = known.groupBy("element").agg(settled.alias("settled")).filter("not settled").select("element")
    open_sets = known.join(mixed, "element").drop("element").distinct()
    pairs = stored(_open_pairs(stored(_open_lists(stored(open_sets, "open"), full, percent), "open-lists"), percent), "pairs")
    more = stored(_compared(pairs, full).filter(f"100 * common >= {percent} * either").select("a", "b"), "links")
    if not more.isEmpty():
        roots = components(links.unionAll(more))

    # the smallest document of each component, for every document
    rooted = sizes.select("set_id", "doc_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
    out = index.select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), "set_id").join(named, "set_id", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _differences(full: DataFrame, percent: int) -> DataFrame:
    """set_id, family, size ``n``, ``distance`` from the family's centre, and where ``close``, the ``difference`` itself.

    The centre holds what more than half of some CENTRE_SETS sets of the family
    hold.  Which sets those are changes how much is pruned later, never what is
    found.  ``excess`` is at most 0 in sum for two sets that link even if all
    their differences are different ones.
    """
    some = full.filter((F.col("size") > 1) & (F.pmod(F.xxhash64("set_id"), F.ceil(F.col("size") / CENTRE_SETS)) == 0))
    asked = some.groupBy("family").agg(F.count("*").alias("asked"))
    # whole sets go to their family before they are taken apart, which moves less than their elements with a family each
    held = some.select("family", "elements").repartition("family").select("family", F.explode("elements").alias("element")).groupBy("family", "element").agg(F.count("*").alias("held"))
    centres = held.join(asked, "family").filter("2 * held > asked").groupBy("family").agg(F.collect_list("element").alias("centre"))
    both = full.join(centres, "family", "left").withColumn("centre", F.coalesce("centre", F.array().cast("array<bigint>")))
    common = F.size(F.array_intersect("elements", "centre"))
    sized = both.select("set_id", "family", "elements", "centre", F.size("elements").alias("n"), (F.size("elements") + F.size("centre") - 2 * common).alias("distance"))
    close = 2 * F.col("distance") <= F.col("n")
    difference = F.when(close, F.concat(F.array_except("elements", "centre"), F.array_except("centre", "elements")))
    excess = (100 + percent) * F.col("distance").cast("bigint") - (100 - percent) * F.col("n")
    return sized.select("set_id", "family", "n", "distance", close.alias("close"), excess.alias("excess"), difference.alias("difference"))


def _certain_links(placed: DataFrame) -> DataFrame:
    """Links (a, b) of close sets with the set of their family that is nearest to the centre, ``b``.

    If any two sets of a family are near enough to the centre to link whatever
    they differ in, both link with that one.
    """
    nearest = placed.filter("close").groupBy("family").agg(F.min(F.struct("excess", "set_id")).alias("nearest"))
    return placed.filter("close").join(nearest, "family").filter("set_id <> nearest.set_id and excess + nearest.excess <= 0").select(F.col("set_id").alias("a"), F.col("nearest.set_id").alias("b"))


def _linked_by_differences(placed: DataFrame, certain: DataFrame, percent: int) -> DataFrame:
    """All other links (a, b) between close sets of one family, unless certain links connect the two.

    Such sets must differ from the centre in the same elements.  Those are few
    and mostly rare, unlike the elements that near copies share.
    """
    inner = certain.select("a").unionAll(certain.select("b")).distinct().select(F.col("a").alias("set_id"), F.lit(True).alias("inner"))
    rows = placed.filter("close and distance > 0").join(inner, "set_id", "left").withColumn("inner", F.coalesce("inner", F.lit(False)))
    entries = rows.select("family", "set_id", "inner", F.explode("difference").alias("element"))
    held_by = entries.groupBy("family", "element").agg(F.count("*").alias("held_by"), F.every("inner").alias("done")).filter("held_by > 1")
    ordered = entries.join(held_by, ["family", "element"]).groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("held_by", "element", "done"))).alias("elements")).join(rows.drop("difference"), "set_id")
    placed_at = ordered.select("set_id", "family", "inner", "distance", "excess", (F.col("distance") - F.size("elements")).alias("alone"), F.posexplode("elements").alias("i", "e"))
    lists = placed_at.filter("not e.done").select("set_id", "family", "inner", "excess", "e.element", (F.col("distance") - F.col("alone") - F.col("i")).alias("behind"))
    x, y = lists.filter("not inner").alias("x"), lists.alias("y")
    enough = 2 * (100 + percent) * F.least("x.behind", "y.behind") >= F.col("x.excess") + F.col("y.excess")
    once = F.col("y.inner") | (F.col("x.set_id") < F.col("y.set_id"))
    pairs = x.join(y, (F.col("x.family") == F.col("y.family")) & (F.col("x.element") == F.col("y.element")) & once & enough).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    left = pairs.join(placed.select(F.col("set_id").alias("a"), F.col("excess").alias("excess_a"), F.col("difference").alias("of_a")), "a")
    both = left.join(placed.select(F.col("set_id").alias("b"), F.col("excess").alias("excess_b"), F.col("difference").alias("of_b")), "b")
    return both.filter(2 * (100 + percent) * F.size(F.array_intersect("of_a", "of_b")) >= F.col("excess_a") + F.col("excess_b")).select("a", "b")


def _open_lists(open_sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Index lists of the sets that are still open, with ``position`` and the list's commonest component, ``main``.

    All elements of these sets are put in order: first those that only sets of
    one component hold, then the others, rarest first.  Sets of different
    components share none of the former, so only their number matters.  A
    passage that very many texts share stands behind the first positions of all
    of them, unless it is nearly the whole text.
    """
    entries = full.select("set_id", "elements").join(open_sets.select("set_id", "root"), "set_id").select("set_id", "root", F.explode("elements").alias("element"))
    holders = Window.partitionBy("element")
    held = entries.select("set_id", "element", F.count("*").over(holders).alias("held_by"), (F.min("root").over(holders) < F.max("root").over(holders)).alias("mixed")).filter("mixed")
    ordered = held.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("held_by", "element"))).alias("elements")).join(open_sets, "set_id")
    first = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1
    alone = F.col("n") - F.size("elements")
    kept = ("set_id", "n", "root", "family", "distance", "close")
    placed = ordered.filter(alone < first).select(*kept, alone.alias("alone"), F.posexplode("elements").alias("i", "e"))
    lists = placed.select(*kept, (F.col("alone") + F.col("i")).alias("position"), "e.element").filter(F.col("position") < first)
    return lists.join(lists.groupBy("element").agg(F.mode("root", True).alias("main")), "element")


def _open_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may link.

    Sets of a list's main component are never paired with each other, nor are
    close sets of one family, whose links are known.  A pair meets where its
    first common element stands, so what lies behind the two positions must be
    enough for a link; and two sets can't link if their distances from a common
    centre differ by more than the sets may.
    """
    x, y = lists.filter("root <> main").alias("x"), lists.alias("y")
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    behind = F.least(F.col("x.n") - F.col("x.position"), F.col("y.n") - F.col("y.position"))
    enough = 100 * behind >= percent * (F.col("x.n") + F.col("y.n") - behind)
    apart = (100 + percent) * F.abs(F.col("x.distance") - F.col("y.distance")) > (100 - percent) * (F.col("x.n") + F.col("y.n"))
    known = (F.col("x.family") == F.col("y.family")) & ((F.col("x.close") & F.col("y.close")) | apart)
    pairs = x.join(y, (F.col("x.element") == F.col("y.element")) & (F.col("x.root") != F.col("y.root")) & once & enough & ~known)
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _lists_of_candidates(index: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The index lists (element, set_id, n), without elements of one set alone and those behind a set's first positions."""
    entries = index.select(F.explode("elements").alias("element"), "set_id").repartition("element").distinct()
    order = Window.partitionBy("element").orderBy("set_id")
    shared = entries.withColumn("shared", F.lag("set_id").over(order).isNotNull() | F.lead("set_id").over(order).isNotNull()).filter("shared")
    held = shared.groupBy("set_id").agg(F.sort_array(F.collect_list("element")).alias("elements")).join(sizes.drop("doc_id"), "set_id")
    first = (F.col("n") - F.ceil(percent * F.col("n") / 100) + 1).cast("int")
    alone = F.col("n_known") - F.size(F.filter("elements", lambda e: e < F.col("limit")))
    left = F.when(F.col("n_known") >= first, F.greatest(first - alone, F.lit(0))).otherwise(F.size("elements"))
    return held.select("set_id", "n", F.explode(F.slice("elements", F.lit(1), left)).alias("element"))

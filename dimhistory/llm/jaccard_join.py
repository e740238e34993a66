"""Exact Jaccard self-join of documents on word shingles, by pivots and shrinking regions.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
three quarters, that is a Jaccard distance of at most a quarter.  That distance is a metric, which
the join uses after a first division of the corpus:

1. *Regions.*  All shingles get one global order, rare ones first.  Two linked documents share a
   shingle among the first quarter of each set, so every document is replicated to the regions
   of those shingles and to no others.  A fixed-size sketch of the counts of all shingles
   supplies the order, which affects speed only.
2. *Pivots.*  The first document of each region is its pivot, and each member's distance to it is
   measured.  A group of thousands of near copies links to its pivot with one pair per copy.  Each
   document belongs to the cell of its nearest pivot.
3. *Recursion.*  Regions that still hold several components are joined again around new pivots,
   for as long as that links many more documents.
4. *Rest.*  Members of different components left in a region are compared unless the triangle
   inequality (their distances to a common pivot differ by over a quarter), the number of
   shingles that can still agree or the parities of their sets rule them out.

Most regions hold a few documents that share a shingle by chance.  All their pairs are compared at once,
so only larger regions need pivots.  A pivot has met every member of its region and then leaves it.

Only links between documents of one component, already known to be connected, are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.llm.components import components
from dimhistory.llm.storage import dealt, discard, stored
from dimhistory.llm.text_arrays import blocks, runs, word_runs

SHINGLE_WORDS = 5
SKETCH_BITS = 21
SKETCH_PARTS = 32
MAX_LEVEL = 15
CELL_DOCUMENTS = 256
SMALL_REGION = 8

# A pair can only link where it may still share 3/7 of the summed sizes: J >= 3/4 means that
# the shared shingles are at least 3/7 of both sets' sizes added.
_MAY_LINK = "7 * least({a}.n - {a}.pos, {b}.n - {b}.pos) >= 3 * ({a}.n + {b}.n)"


def _shingles(column: pa.ChunkedArray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, shingle hashes of each text, repeats included) for blocks of rows."""
    for first, block in blocks(column):
        words = block.word_hashes(lower=True)
        at, hashes = word_runs(block, words, SHINGLE_WORDS)
        bounds = np.searchsorted(at, block.word_offsets)
        out = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for k in np.flatnonzero((block.n_words() > 0) & (block.n_words() < SHINGLE_WORDS)):
            out[k] = runs(words[block.word_offsets[k] : block.word_offsets[k + 1]], int(block.n_words()[k]))
        yield first, out


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    for batch in batches:
        for _, sets in _shingles(batch.column("text")):
            hashes = np.concatenate(sets)
            counts += np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
    if counts.any():
        parts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32).reshape(SKETCH_PARTS, -1)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(SKETCH_PARTS), pa.int32()), "counts": pa.array([p.tobytes() for p in parts], pa.binary())})


def _add_counts(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, part = 0, None
    for batch in group:
        for row in batch.to_pylist():
            part = row["part"]
            total = total + np.frombuffer(row["counts"], np.uint32).astype(np.uint64)
    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def commonness(documents: DataFrame) -> np.ndarray:
    """How far each slot of the shingle sketch is above what chance explains, in powers of two (0: not).

    Slots fill evenly with rare shingles, give or take the square root of their mean.  Four times that tells a
    common shingle from a full slot, so what counts as common grows only with the root of the corpus.
    """
    sketch = documents.select("text").mapInArrow(_count_shingles, "part int, counts binary")
    rows = sketch.groupBy("part").applyInArrow(_add_counts, "part int, counts binary").collect()  # SKETCH_PARTS rows
    counts = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), dtype=np.float64)
    for row in rows:
        counts[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    counts = counts.ravel()
    mean = max(counts.mean(), 1.0)
    excess = (counts - mean) / (4 * np.sqrt(mean))
    level = np.where(excess > 1, 1 + np.log2(np.maximum(excess, 1.0)), 0.0)
    return np.minimum(level, MAX_LEVEL).astype(np.uint8)


def _parities(keys: np.ndarray) -> bytes:
    """One bit for each of a power of two of bins, at least one bin a shingle: whether it holds an odd number of them."""
    bins = 1 << max(6, (len(keys) - 1).bit_length())
    odd = np.bincount((keys & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _profiles(levels):
    """Set size, parities and first shingles in the global order of each document; exact copies within a task name the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, seen = levels.value.astype(np.uint64), {}
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, sets in _shingles(batch.column("text")):
                sizes, copy_of, leading, parities = [], [], [], []
                for k, hashes in enumerate(sets):
                    own = ids[first + k]
                    order = level[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)] << np.uint64(59)
                    keys = np.unique(order | (hashes & np.uint64((1 << 59) - 1)))
                    n = len(keys)
                    digest = (n, int(keys.sum()), int(np.bitwise_xor.reduce(keys * (keys | np.uint64(1))))) if n else None
                    twin = seen.setdefault(digest, own) if n and own is not None else own
                    sizes.append(n)
                    copy_of.append(twin)
                    parities.append(_parities(keys))
                    leading.append(keys[: n - (3 * n + 3) // 4 + 1].view(np.int64) if n and twin == own and own is not None else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[first : first + len(sets)], pa.int64()),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "copy_of": pa.array(copy_of, pa.int64()),
                    "parities": pa.array(parities, pa.binary()),
                    "leading": pa.ListArray.from_arrays(np.cumsum([0, *map(len, leading)], dtype=np.int32), np.concatenate(leading)),
                })

    return run


def _similarities(key, pairs: pa.Table, texts: pa.Table) -> pa.Table:
    """Shared and united shingles of each pair of a cell."""
    own = {}
    for first, sets in _shingles(texts["text"]):
        for k, hashes in enumerate(sets):
            own[texts["doc_id"][first + k].as_py()] = np.unique(hashes)
    a, b = pairs["a"].to_pylist(), pairs["b"].to_pylist()
    shared = [len(np.intersect1d(own[x], own[y], assume_unique=True)) for x, y in zip(a, b)]
    united = [len(own[x]) + len(own[y]) - n for x, y, n in zip(a, b, shared)]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "shared": pa.array(shared, pa.int64()), "united": pa.array(united, pa.int64())})


def _may_agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose parities show that their sets differ in too many shingles.

    Bins of different parity hold at least one shingle that only one of the sets has, so their number never
    overstates the difference, which is at most a seventh of the summed sizes where J >= 3/4.
    """
    for batch in batches:
        total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        differ = np.zeros(len(total), np.int64)
        for k, (a, b) in enumerate(zip(batch.column("parities_a").to_pylist(), batch.column("parities_b").to_pylist())):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            if len(a) != len(b):  # the finer bins add up to the coarser ones
                few = min(len(a), len(b))
                a, b = (np.bitwise_xor.reduce(x.reshape(-1, few), axis=0) for x in (a, b))
            differ[k] = np.bitwise_count(a ^ b).sum()
        yield batch.filter(pa.array(7 * differ <= total)).select(["a", "b"])


def _measured(pairs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Exact shingle counts of the pairs that can link by their parities.

    Documents that pairs connect are dealt to cells of bounded size, a large group to one cell for every
    two of its blocks, so that a text travels once to each cell and not once for each of its pairs.
    """
    bins = lambda side: members.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("parities").alias(f"parities_{side}"))
    pairs = stored(pairs.join(bins("a"), "a").join(bins("b"), "b").mapInArrow(_may_agree, "a long, b long").distinct(), "pairs")
    groups = components(pairs)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / CELL_DOCUMENTS).alias("blocks"))
    bundles = 1 + groups.count() // CELL_DOCUMENTS
    placed = stored(
        groups.join(sizes, "component").select(
            F.col("node").alias("doc_id"),
            F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component")).alias("cell"),
            F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        ),
        "cells",
    )
    end = lambda side: placed.select(F.col("doc_id").alias(side), F.col("cell").alias(f"cell_{side}"), F.col("block").alias(f"block_{side}"))
    dealt = stored(
        pairs.join(end("a"), "a").join(end("b"), "b").select("a", "b", F.col("cell_a").alias("cell"), F.least("block_a", "block_b").alias("low"), F.greatest("block_a", "block_b").alias("high")),
        "dealt-pairs",
    )
    key = ["cell", "low", "high"]
    text_key = [f"text_{k}" for k in key]
    needed = dealt.select(*[F.col(k).alias(t) for k, t in zip(key, text_key)], F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(texts, "doc_id")
    distances = stored(dealt.groupBy(*key).cogroup(needed.groupBy(*text_key)).applyInArrow(_similarities, "a long, b long, shared long, united long"), "distances")
    for table in (pairs, groups, placed, dealt):
        discard(table)
    return distances


def _links(measured: DataFrame) -> DataFrame:
    return measured.where("100 * shared >= 75 * united").select("a", "b")


class _Parities:
    """The parities of a region's members, which may have different numbers of bins, side by side."""

    def __init__(self, parities: np.ndarray):
        self.bits = [np.frombuffer(p, np.uint64) for p in parities]
        self.words = np.fromiter(map(len, self.bits), np.int64, len(self.bits))
        self.folded: dict[int, np.ndarray] = {}

    def _table(self, words: int) -> np.ndarray:
        """One row a member, its finer bins added up to coarser ones; members with fewer bins have none set."""
        if words not in self.folded:
            self.folded[words] = np.zeros((len(self.bits), words), np.uint64)
            for k in np.flatnonzero(self.words >= words):
                self.folded[words][k] = np.bitwise_xor.reduce(self.bits[k].reshape(-1, words), axis=0)
        return self.folded[words]

    def differing(self, i: int, others: np.ndarray) -> np.ndarray:
        """In how many bins member ``i`` and each of the ``others`` differ."""
        words, out = np.minimum(self.words[others], self.words[i]), np.zeros(len(others), np.int64)
        for w in np.unique(words):
            table, same = self._table(int(w)), words == w
            out[same] = np.bitwise_count(table[others[same]] ^ table[i]).sum(axis=1)
        return out


def _rest_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different components in each region that no bound rules out; rows come sorted by region."""
    names = ("region", "doc", "n", "pos", "component", "pivot", "distance", "n_shingles", "parities")

    def pairs(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(rows["component"], kind="stable")
        rows = {k: v[order] for k, v in rows.items()}
        n, reach, parities = rows["n"], 7 * (rows["n"] - rows["pos"]), _Parities(rows["parities"])
        # members of the components before a row's own are the ones it is compared with
        before = np.searchsorted(rows["component"], rows["component"], side="left")
        for i in np.flatnonzero(before):
            other = slice(0, before[i])
            total = 3 * (n[other] + n[i])
            near = (reach[other] >= total) & (reach[i] >= total)
            near &= (rows["pivot"][other] != rows["pivot"][i]) | (np.abs(rows["distance"][other] - rows["distance"][i]) <= 0.2500001)
            near = np.flatnonzero(near)
            near = near[7 * parities.differing(i, near) <= rows["n_shingles"][near] + rows["n_shingles"][i]]
            found = rows["doc"][near]
            if len(found):
                yield pa.RecordBatch.from_pydict({"a": np.minimum(found, rows["doc"][i]), "b": np.maximum(found, rows["doc"][i])})

    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        now = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in names}
        if held is not None:
            now = {k: np.concatenate([held[k], now[k]]) for k in names}
        cuts = np.flatnonzero(np.diff(now["region"])) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield from pairs({k: v[a:b] for k, v in now.items()})
        last = cuts[-1] if len(cuts) else 0
        held = {k: v[last:] for k, v in now.items()}
    if held is not None and len(held["doc"]):
        yield from pairs(held)


def _first_pairs(regions: DataFrame) -> DataFrame:
    """Pairs that may link: all those of small regions, and each other member of a larger one with its pivot."""
    small = regions.where(F.col("size") <= SMALL_REGION).groupBy("region").agg(F.collect_list(F.struct("doc", "n", "pos")).alias("m"))
    partners = f"filter(m, y -> x.doc < y.doc and {_MAY_LINK.format(a='x', b='y')})"
    within = small.select(F.expr(f"inline(flatten(transform(m, x -> transform({partners}, y -> struct(x.doc as a, y.doc as b)))))"))
    large = _unsettled(regions).withColumn("member", F.struct("n", "pos")).where(_MAY_LINK.format(a="member", b="first"))
    return within.unionByName(large.select(F.col("first.doc").alias("a"), F.col("doc").alias("b"))).distinct()


def _unsettled(regions: DataFrame) -> DataFrame:
    """Members of larger regions that may link with others than their pivot, which meets them all."""
    return regions.where(F.col("size") > SMALL_REGION).where("doc <> first.doc")


def link_components(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents`` (doc_id long, text string).

    The component is the smallest doc_id reachable by links.  NULL, empty and word-free texts have
    no shingles and link with nothing; a text of one to four words has one shingle, the whole.
    Rows that repeat a doc_id count as one document with several texts.  A row whose doc_id is
    NULL links with nothing and has a NULL component.  Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    if documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return _link_distinct(documents)
    # every row is joined on its own; then rows of one doc_id tie their components together
    keyed = stored(documents.withColumn("row", F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())), "keyed-texts")
    linked = stored(_link_distinct(keyed.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row"), "linked-rows")
    rows = stored(linked.join(keyed.where("row is not null").select("row", "doc_id"), "row", "left").drop("row"), "linked-documents")
    first = rows.groupBy("component_id").agg(F.min("doc_id").alias("b"))
    joined = components(rows.join(first, "component_id").select(F.col("doc_id").alias("a"), "b"))
    return (
        rows.select("doc_id", "n_shingles")
        .join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _link_distinct(documents: DataFrame) -> DataFrame:
    """:func:`link_components` of rows (doc_id, text) that share no doc_id but NULL."""
    spark = documents.sparkSession
    levels = spark.sparkContext.broadcast(commonness(documents))
    profiles = stored(documents.mapInArrow(_profiles(levels), "doc_id long, n_shingles long, copy_of long, parities binary, leading array<long>"), "profiles")

    region = Window.partitionBy("region")
    entry = F.struct("doc", "n", "pos")
    regions = stored(
        profiles.select(F.col("doc_id").alias("doc"), F.col("n_shingles").cast("int").alias("n"), F.posexplode("leading").alias("pos", "region"))
        .withColumn("first", F.min(entry).over(region))
        .withColumn("last", F.max("doc").over(region))
        .withColumn("smallest", F.min("n").over(region))
        .withColumn("size", F.count("*").over(region))
        .withColumn("region", F.xxhash64(F.bit_xor(F.xxhash64("doc")).over(region), "size"))
        .where("first.doc <> last and 7 * (n - pos) >= 3 * (n + smallest)")
        # shingles of the same documents make one region, in which each counts with its best position
        .groupBy("region", "doc", F.col("first.doc").alias("first_doc"))
        .agg(F.min("n").alias("n"), F.min("pos").alias("pos"), F.min("size").alias("size"), F.min("first.n").alias("first_n"), F.min("first.pos").alias("first_pos"))
        .select("region", "doc", "n", "pos", "size", F.struct(F.col("first_doc").alias("doc"), F.col("first_n").alias("n"), F.col("first_pos").alias("pos")).alias("first")),
        "regions",
    )
    members = stored(profiles.drop("leading"), "members")
    discard(profiles)
    texts = dealt(documents.where("doc_id is not null"), "doc_id", "texts")

    measured = _measured(_first_pairs(regions), texts, members)
    links, n_links, crowded, behind = _links(measured), 0, _unsettled(regions), regions
    while True:
        joined = components(links)
        cells = measured.groupBy(F.col("b").alias("doc")).agg(F.min(F.struct((1 - F.col("shared") / F.col("united")).alias("distance"), F.col("a").alias("pivot"))).alias("cell"))
        state = joined.withColumnRenamed("node", "doc").join(cells, "doc", "full_outer")
        open_regions = stored(
            crowded.select("region", "doc", "n", "pos")
            .join(state, "doc", "left")
            .select(
                "region", "doc", "n", "pos",
                F.coalesce("component", "doc").alias("component"),
                F.coalesce("cell.pivot", "doc").alias("pivot"),
                F.coalesce("cell.distance", F.lit(0.0)).alias("distance"),
            )
            .withColumn("lowest", F.min("component").over(region))
            .withColumn("highest", F.max("component").over(region))
            .where("lowest <> highest")
            # the next pivot of a region is the first member outside its lowest component
            .withColumn("next", F.min(F.when(F.col("component") != F.col("lowest"), entry)).over(region)),
            "open-regions",
        )
        discard(behind)
        discard(joined)
        behind = open_regions
        sizes = open_regions.groupBy("region", "component").count().groupBy("region").agg(F.sum("count").alias("m"), F.sum(F.col("count") * F.col("count")).alias("own"))
        left, rows = sizes.agg(F.coalesce(F.sum((F.col("m") * F.col("m") - F.col("own")) / 2), F.lit(0)), F.coalesce(F.sum("m"), F.lit(0))).first()
        found = links.count()
        if left <= 4 * rows or found <= 1.05 * n_links:
            break
        n_links, crowded = found, open_regions.where("doc <> next.doc")  # a region of one component stays one
        pairs = (
            crowded.withColumn("member", F.struct("n", "pos")).where(_MAY_LINK.format(a="member", b="next"))
            .select(F.col("next.doc").alias("a"), F.col("doc").alias("b")).distinct()
            .join(measured, ["a", "b"], "left_anti")
        )
        measured = measured.unionByName(_measured(pairs, texts, members))
        links = _links(measured)

    rest = (
        open_regions.drop("lowest", "highest", "next")
        .join(members.select(F.col("doc_id").alias("doc"), "n_shingles", "parities"), "doc")
        .repartition("region").sortWithinPartitions("region")
        .mapInArrow(_rest_pairs, "a long, b long").distinct()
        .join(measured.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    links = links.unionByName(_links(_measured(rest, texts, members)))
    copies = members.where("copy_of <> doc_id").select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b"))
    joined = components(links.unionByName(copies))
    discard(open_regions)
    discard(texts)
    return (
        members.select("doc_id", "n_shingles")
        .join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )

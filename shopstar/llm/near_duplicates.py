"""Near-duplicate documents through SetSketch registers.

A document's set is its distinct word shingles. Documents with equal sets form
a class and only one of them goes on. Each class is sketched by registers:
the minimum of a hash over the set, as an exponential variable, on an
exponentially spaced integer scale. Registers merge by maximum and are equal
with a chance close to the Jaccard similarity, so bands of registers bring
similar classes into a bucket. Register comparisons then estimate the
similarity by likelihood, and the full sets confirm every link.

No bucket is compared pair by pair: first every class is linked to the best of
its buckets' smallest ids. Classes that this leaves outside the main component
of a bucket are then compared with the rest of that bucket, in blocks: once for
their likeliest partners, and once for every partner still in another
component, so that no link between two components is missed. These partners
can be most pairs of a large group, so they are not listed: only as many as
hold the group together are, and its full sets are then compared in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.components import connected_components
from shopstar.llm.tables import read
from shopstar.session import ScratchTables

REGISTERS = 256
#: With 32 bands of 4 registers a pair at similarity 0.8 misses all buckets
#: once in 20 million pairs. The other registers only sharpen estimates.
BANDS, ROWS = 32, 4
#: Base of the register scale and rate of the exponential variables.
BASE, RATE = 1.001, 20.0
#: How far an estimate may lie below the threshold before a pair is dropped
#: unconfirmed: over four standard deviations, from all registers and from those
#: of the bands alone.
SLACK, BAND_SLACK = 0.105, 0.15
#: Pairs that one task confirms.
TASK_PAIRS = 4_000
#: Classes compared at once; a bucket beyond this size is split into blocks.
BLOCK = 256
#: Ids up to this number (8 bytes each) are broadcast to pick out their texts.
BROADCAST_IDS = 1_000_000

#: Shingles of a group that are compared at once; a larger group is split into blocks.
BLOCK_SHINGLES = 250_000

#: Word hashes that a task keeps: some 110 MB.
_WORDS_KEPT = 800_000
#: Texts and sets that a task keeps while it confirms pairs, in bytes.
_SETS_KEPT = 16 << 20


class Shingler:
    """Distinct word shingles of texts, as sorted 64-bit hashes."""

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}

    def __call__(self, text: bytes | None) -> np.ndarray:
        # On bytes, lower() touches A-Z only and split() cuts at ASCII white space only.
        words = (text or b"").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self.known) > _WORDS_KEPT:
            self.known = {}
        known, digest = self.known, xxhash.xxh3_64_intdigest
        for word in set(words).difference(known):
            known[word] = digest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k:k + len(mixed)]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set; those of a union are the element-wise maximum."""
    # 32 bits tell minima apart well beyond the scale's steps, and are several times faster than 64.
    factors = np.random.default_rng(20).integers(0, 2**31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    mixed = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(mixed), 256):
        np.minimum(least, (mixed[start:start + 256, None] * factors).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of sets of known sizes, to 0.01.

    ``above`` and ``below`` count the registers in which the first set's value
    is larger and smaller.
    """
    grid = np.linspace(0, 1, 101)
    share = (n_a / (n_a + n_b))[:, None]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    same = np.clip(1 - more - less, 1e-9, 1)
    above, below = above[:, None], below[:, None]
    likelihood = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)
    # Beyond the ratio of the sizes no similarity is possible.
    possible = grid <= np.minimum(share / (1 - share), (1 - share) / share) + 0.005
    return grid[np.where(possible, likelihood, -np.inf).argmax(axis=1)]


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, set size ``n``, and for non-empty sets their digest ``same`` and registers ``regs``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(width)
        for batch in batches:
            sizes, digests, regs = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = shingles(text.as_py())
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                regs.append(registers(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(regs, pa.binary())],
                ["doc_id", "n", "same", "regs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n long, same binary, regs binary")


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the similarity that the registers give."""
    @F.arrow_udf("double")
    def similarity(regs_a: pa.Array, regs_b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(r.to_pylist()), np.uint16).reshape(-1, REGISTERS) for r in (regs_a, regs_b))
        return pa.array(estimate((a > b).sum(axis=1), (a < b).sum(axis=1), n_a.to_numpy(), n_b.to_numpy()))

    of = lambda end: classes.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("regs").alias(f"regs_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", similarity("regs_a", "regs_b", "n_a", "n_b").alias("estimate"))


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets have ``100 * common >= percent * union``."""
    @F.arrow_udf("boolean")
    def linked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingles = Shingler(width)
        sets: dict[bytes, np.ndarray] = {}
        size = 0

        def shingled(text: bytes) -> np.ndarray:
            nonlocal size
            if text not in sets:
                if size > _SETS_KEPT:
                    sets.clear()
                    size = 0
                found = sets[text] = shingles(text)
                size += len(text) + found.nbytes
                return found
            return sets[text]

        for a, b in batches:
            out = []
            for left, right in zip(a.cast(pa.binary()).to_pylist(), b.cast(pa.binary()).to_pylist(), strict=True):
                first, second = shingled(left), shingled(right)
                common = len(np.intersect1d(first, second, assume_unique=True))
                out.append(100 * common >= percent * (len(first) + len(second) - common))
            yield pa.array(out, pa.bool_())

    # Few bytes of pairs stand for much text, so their number sets the tasks.
    pairs = pairs.repartition(1 + pairs.count() // TASK_PAIRS, "a", "b").sortWithinPartitions("a")
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs)
    of = lambda end: texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").where(linked("text_a", "text_b")).select("a", "b")


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of distinct ids."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def spanning_pairs(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some true places of a matrix that connect all rows and columns which its true places connect."""
    rows, columns = [], []
    near = near.copy()
    for start in range(len(near)):
        new = np.array([start])
        while len(new):
            # Columns that these rows reach, each from the first of them, and then the rows that those columns reach.
            reached = np.nonzero(near[new].any(axis=0))[0]
            rows.append(new[near[np.ix_(new, reached)].argmax(axis=0)] if len(reached) else reached)
            columns.append(reached)
            near[new] = False
            new = np.nonzero(near[:, reached].any(axis=1))[0]
            rows.append(new)
            columns.append(reached[near[np.ix_(new, reached)].argmax(axis=1)] if len(new) else new)
            near[:, reached] = False
    return np.concatenate(rows), np.concatenate(columns)


def links_across(sets: list[np.ndarray], component: np.ndarray, first: np.ndarray, second: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places of linked sets that join all components with a link between the ``first`` and ``second`` part."""
    component, links = component.copy(), []
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    held = np.zeros(codes.max() + 1, bool)
    labels, members = np.unique(component, return_counts=True)
    # Of two components one is not the largest.
    for a in np.nonzero(component != labels[members.argmax()])[0]:
        own = codes[starts[a]:starts[a] + sizes[a]]
        held[own] = True
        common = np.add.reduceat(held[codes], starts, dtype=np.int64)
        held[own] = False
        linked = (100 * common >= percent * (sizes + sizes[a] - common)) & (first[a] & second | second[a] & first)
        for b in np.nonzero(linked)[0]:
            if component[b] != component[a]:
                links.append((a, b))
                component[component == component[b]] = component[a]
    return links


def _links_in_groups(groups: DataFrame, classes: DataFrame, labels: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that join the components within each group (``id``, ``group``), found on full sets."""
    texts = _texts_of(groups.select(F.col("id").alias("doc_id")), docs).withColumnRenamed("doc_id", "id")
    sizes = groups.join(classes.select("id", "n"), "id").groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    placed = groups.join(sizes, "group").join(labels, "id", "left").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # Each block meets each other one, and itself.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = ["group", "low", "high"]
    placed = placed.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                           "id", F.coalesce("component", "id").alias("component")).join(texts, "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(width)
        place, rows = None, []

        def links() -> pa.RecordBatch:
            found = []
            if len({component for _, component, _, _ in rows}) > 1:
                ids, components, blocks, sets = zip(*rows)
                blocks = np.array(blocks)
                found = [(ids[a], ids[b]) for a, b in links_across(list(sets), np.array(components), blocks == place[1], blocks == place[2], percent)]
            return pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for *key, block, doc_id, component, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != place:
                    if rows:
                        yield links()
                    place, rows = key, []
                rows.append((doc_id, component, block, shingles(text)))
        if rows:
            yield links()

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.select(*met, "block", "id", "component", F.col("text").cast("binary")).repartition(tasks, *met).sortWithinPartitions(*met).mapInArrow(
        compare, "a long, b long")


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Each class once per band, with its bucket: a hash of the band's registers."""
    return classes.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).select(
        "id", "band", F.expr(f"xxhash64(substring(regs, band * {2 * ROWS} + 1, {2 * ROWS}))").alias("bucket"))


def _across_components(classes: DataFrame, shared: DataFrame, labels: DataFrame, least: float, likeliest: bool, scratch: ScratchTables, name: str) -> DataFrame:
    """Pairs of a bucket in different components that may be linked.

    ``shared`` has the members (``id``) of every bucket (``band``, ``bucket``)
    that holds several classes. In each bucket the classes outside its largest component are compared with
    all others, block by block. A pair counts in the first band it shares.
    With ``likeliest`` each class gives only its best pair, if its estimate is
    ``least`` or more. Without, as many pairs come as connect what all of them
    do. Only the registers of the bands travel to the blocks, once per band.
    """
    members = shared.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = members.groupBy("band", "bucket", "component").agg(F.count("*").alias("size"))
    mixed = groups.groupBy("band", "bucket").agg(
        F.count("*").alias("groups"), F.sum("size").alias("size"),
        F.max(F.struct("size", "component")).alias("main")).where("groups > 1")
    # Written, so that its real size decides whether all members need a shuffle to meet it.
    mixed = scratch.put(mixed.select("band", "bucket", "size", F.col("main.component").alias("main")), f"mixed-{name}")
    placed = members.join(mixed, ["band", "bucket"])
    banded = classes.withColumn("regs", F.expr(f"substring(regs, 1, {2 * BANDS * ROWS})"))
    placed = placed.join(banded, "id").withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)))
    row = F.struct("id", "component", "n", "regs", (F.col("component") == F.col("main")).alias("inside"))
    blocks = placed.groupBy("band", "bucket", "block").agg(F.collect_list(row).alias("all"))
    outside = placed.where("component != main").groupBy("band", "bucket", "block").agg(F.collect_list(row).alias("outside"))

    def pairs_of(band: int, outside: pa.Array, members: pa.Array) -> np.ndarray:
        def unpack(rows: pa.Array) -> tuple:
            of = lambda name: rows.field(name).to_numpy(zero_copy_only=False)
            regs = np.frombuffer(b"".join(rows.field("regs").to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
            return of("id"), of("component"), of("n"), of("inside"), regs

        (a, a_component, a_n, _, a_regs), (b, b_component, b_n, b_inside, b_regs) = unpack(outside), unpack(members)
        wanted = (a_component[:, None] != b_component) & (likeliest | b_inside | (a[:, None] < b))
        wanted &= np.minimum(a_n[:, None], b_n) >= least * np.maximum(a_n[:, None], b_n)
        same = np.stack([(regs == b_regs).sum(axis=1) for regs in a_regs]) * wanted
        same[same < (least + SLACK - BAND_SLACK) * BANDS * ROWS] = 0
        if likeliest:
            best = same.argmax(axis=1)
            i = np.nonzero(same[np.arange(len(a)), best])[0]
            j = best[i]
        else:
            i, j = np.nonzero(same)
            first = np.full(len(i), BANDS)
            for k in reversed(range(BANDS)):
                cut = slice(k * ROWS, (k + 1) * ROWS)
                first[(a_regs[i, cut] == b_regs[j, cut]).all(axis=1)] = k
            same[i[first != band], j[first != band]] = 0
            i, j = spanning_pairs(same > 0)
        return np.stack([a[i], b[j], same[i, j], np.full(len(i), band)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((4, 0), np.int64)]
            for band, left, right in zip(*batch.columns, strict=True):
                found.append(pairs_of(band.as_py(), left.values, right.values))
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(found, axis=1))], ["a", "b", "same", "band"])

    pairs = outside.drop("block").join(blocks.drop("block"), ["band", "bucket"]).select("band", "outside", "all").mapInArrow(
        compare, "a long, b long, same long, band long")
    if likeliest:
        pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("same", "b")).alias("b"))
    # Written, so that its real size decides whether all registers need a shuffle to meet it.
    pairs = scratch.put(pairs.select("a", "b"), f"candidates-{name}")
    return pairs if not likeliest else _estimated(pairs, classes).where(f"estimate >= {least}").select("a", "b")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest ``doc_id`` it reaches over links) and ``kept`` (whether that is
    its own). Documents are linked when their sets of ``width``-word shingles
    share at least ``percent`` per cent of their union. A text with fewer words
    is one shingle; null, empty and blank texts have none and link with
    nothing. ``doc_id`` is an integer and names one document: repeated rows are
    all returned alike. A row without ``doc_id`` links with nothing and is kept.
    """
    scratch = ScratchTables(docs.sparkSession, "near-duplicates")
    sketches = scratch.put(_sketches(docs, width), "sketches")
    usable = sketches.where("same is not null and doc_id is not null")
    firsts = usable.groupBy("same").agg(F.min("doc_id").alias("id"))
    classes = scratch.put(
        usable.join(firsts.withColumnRenamed("id", "doc_id"), ["same", "doc_id"]).dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("id"), "n", "regs"), "classes")

    members = _bucket_members(classes)
    leaders = scratch.put(
        members.groupBy("band", "bucket").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1").drop("size"), "leaders")
    # Most buckets hold one class; only the others are looked at again.
    shared = scratch.put(members.join(leaders, ["band", "bucket"]), "shared")
    # The leader with which a class shares most buckets.
    to_leader = shared.where("id != leader").groupBy("id", "leader").agg(F.count("*").alias("times"))
    nearest = scratch.put(
        to_leader.groupBy(F.col("id").alias("b")).agg(F.max_by("leader", F.struct("times", -F.col("leader"))).alias("a")), "nearest")
    shared = shared.drop("leader")
    least = percent / 100 - SLACK
    pairs = scratch.put(_estimated(nearest, classes).where(f"estimate >= {least}").select("a", "b"), "to-leader")
    links = scratch.put(_confirmed(pairs, docs, width, percent), "links")
    labels = scratch.put(connected_components(links, scratch, "first"), "labels")

    pairs = scratch.put(_across_components(classes, shared, labels, least, True, scratch, "likeliest"), "across-likeliest")
    links = links.unionByName(scratch.put(_confirmed(pairs, docs, width, percent), "links-likeliest"))
    labels = scratch.put(connected_components(links, scratch, "likeliest"), "components-likeliest")

    pairs = _across_components(classes, shared, labels, least, False, scratch, "all")
    groups = scratch.put(connected_components(pairs, scratch, "groups").withColumnRenamed("component", "group"), "groups")
    links = links.unionByName(scratch.put(_links_in_groups(groups, classes, labels, docs, percent, width), "links-all"))
    labels = scratch.put(connected_components(links, scratch, "all"), "components-all")

    of_class = firsts.join(labels, "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    return sketches.join(of_class, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles, one row each."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), width=2)

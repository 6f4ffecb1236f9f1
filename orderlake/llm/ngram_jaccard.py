"""Similarity join of documents on their word shingles, by partition signatures.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches the threshold; linked documents form components.

1. The hash domain of the shingles is cut into parts, and similar sets agree in
   some parts.  A small set gives the content of its d + 1 best parts, where d is
   the largest number of shingles, and so of parts, in which a similar set can
   differ.  A large set has too many for that.  There each part is stood for by two
   of its shingles, the smallest in two orders, and a fixed list of subsets of
   parts gives the signatures: three parts that agree make one common signature.
2. Sets that share a signature form a group, and each group has a pivot.  Every
   member is first compared with one pivot alone, which joins large families of
   copies at a cost in proportion to their size.
3. Groups with one pivot form a family.  Members that are not yet joined to the
   pivot are compared with the whole family, in blocks: a task holds the full
   sets of two blocks and returns only the links, so pairs are never listed.

Sketches of 256 bytes rule out unlike pairs.  Full sets are built only for the
documents that are left, and every link rests on their exact similarity.  A pair of
small sets always shares a signature; a similar pair of large ones lacks one about
twice in a billion.

Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import likely_rows, stored
from orderlake.llm.words import U64, distinct_pairs, mix, shingles, slices, words_of
from orderlake.operators.graph import connected_components

BAND = 4  # sizes in [4^i, 4^(i+1)) share one partitioning of the hash domain
LARGE = 256  # sets of this size have signatures of subsets of parts
PARTS = 64  # parts of a large set
SKETCH = 256  # bytes of a set's sketch: one of the smallest hash in each 256th of the hash domain, 0 if it has none
DEVIATIONS = 7  # standard deviations that the sketches of a similar pair may fall short
BLOCK_SETS = 1_000  # sets in one block of a family, on average
BLOCK_SHINGLES = 4_000_000  # shingles in one block, on average
COLUMNS = 4_096  # shingles whose common members are counted at once
PROFILE = "doc_id long, key long, n_shingles long, node long, signatures array<long>, sketch array<tinyint>"

_PLACES = np.random.default_rng(5).permutation(2 * PARTS)  # the smallest shingles of all parts, in both orders
SUBSETS = _PLACES[: len(_PLACES) // 3 * 3].reshape(-1, 3)


def _part_signatures(row: np.ndarray, shingle: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, signature)`` for small sets, given as sorted distinct pairs: each
    signature is the content of one part."""
    use = size[row] < LARGE
    row, shingle, size = row[use], shingle[use], np.minimum(size, LARGE - 1)
    band = np.zeros(len(size), np.int64)
    for limit in BAND ** np.arange(1, 16):
        band += size >= limit
    top = BAND ** (band + 1)  # first size of the next band
    largest = size * 100 // percent  # size of the largest similar set
    rows, found = [], []
    next_band = np.where((largest >= top) & (top < LARGE), largest, -1)  # similar sets beyond LARGE share subsets
    for step, partner in ((0, np.minimum(largest, top - 1)), (1, next_band)):
        use = partner[row] >= 0
        r, s = row[use], shingle[use]
        if not len(r):
            continue
        differ = (100 - percent) * (size + partner) // (100 + percent)
        parts = np.maximum(16, BAND ** (band + 1 + step) // 2).astype(U64)
        part = mix(s ^ U64(0xA5A5A5A5A5A5A5A5)) % parts[r]
        order = np.lexsort((part, r))
        r, s, part = r[order], s[order], part[order]
        first = np.flatnonzero(np.r_[True, (r[1:] != r[:-1]) | (part[1:] != part[:-1])])
        held = np.diff(np.r_[first, len(r)])
        content = mix(np.add.reduceat(s, first) ^ mix(part[first] + ((band[r[first]] + step).astype(U64) << U64(40))))
        r = r[first]
        order = np.lexsort((content, -held, r))
        r, content = r[order], content[order]
        starts = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
        occupied = np.diff(np.r_[starts, len(r)])
        rank = np.arange(len(r)) - np.repeat(starts, occupied)
        best = rank <= differ[r]
        # Sets crowded into too few parts have no sure common part: they all meet in one group of their band.
        crowded = r[starts][occupied <= differ[r[starts]]]
        rows += [r[best], crowded]
        found += [content[best], mix((band[crowded] + step).astype(U64))]
    return (np.concatenate(rows), np.concatenate(found)) if rows else (row, shingle)


def _least_of_parts(row: np.ndarray, shingle: np.ndarray, rows: int, parts: int, order: int = 0) -> np.ndarray:
    """The smallest shingle of each part of each set, by value or in another
    ``order``; 0 for an empty part."""
    part = (shingle >> U64(65 - parts.bit_length())).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])][: len(row)])
    least = np.zeros((rows, parts), U64)
    if len(first):
        least[row[first], part[first]] = np.minimum.reduceat(mix(shingle ^ U64(order)), first) if order else shingle[first]
    return least


def _signatures(row: np.ndarray, shingle: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, signature)`` for the sets given as sorted distinct pairs."""
    small, content = _part_signatures(row, shingle, size, percent)
    large = np.flatnonzero(size * 100 >= LARGE * percent)  # all that can be similar to a set of LARGE shingles
    place = np.full(len(size), -1)
    place[large] = np.arange(len(large))
    use = place[row] >= 0
    least = np.hstack([_least_of_parts(place[row[use]], shingle[use], len(large), PARTS, order) for order in (0, 0x51ED27)])[:, SUBSETS]
    total = np.zeros(least.shape[:2], U64) + np.arange(len(SUBSETS), dtype=U64)
    for k in range(SUBSETS.shape[1]):
        total = mix(total ^ least[:, :, k])
    full = (least != 0).all(axis=2)
    return np.r_[small, np.repeat(large, full.sum(axis=1))], np.r_[content, total[full]]


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows and shingles of the distinct sets, each set's size and its identity."""
    row, shingle = distinct_pairs(*shingles(words_of(texts, lower=True), width))
    size = np.bincount(row, minlength=len(texts))
    total = np.zeros(len(texts), U64)
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, int)
    if len(row):
        total[row[first]] = np.add.reduceat(mix(shingle), first)
    return row, shingle, size, mix(total + size.astype(U64))


def _lists(row: np.ndarray, value: np.ndarray, rows: int) -> pa.Array:
    order = np.argsort(row, kind="stable")
    offsets = np.r_[0, np.cumsum(np.bincount(row, minlength=rows))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(value[order].view(np.int64)))


def _profiler(width: int, percent: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a set's signatures and sketch leave each task once
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                row, shingle, size, node = _sets(part.column("text"), width)
                new = np.zeros(b - a, bool)
                for i in np.flatnonzero(size):
                    if (key := int(node[i])) not in seen:
                        seen.add(key)
                        new[i] = True
                fresh = new[row]
                row, shingle = row[fresh], shingle[fresh]
                signatures = _lists(*_signatures(row, shingle, np.where(new, size, 0), percent), b - a)
                least = _least_of_parts(row, shingle, b - a, SKETCH)
                sketch = np.where(least > 0, np.maximum(least.astype(np.uint8), 1), 0)[new].astype(np.uint8).view(np.int8)
                ends = np.r_[0, np.cumsum(new)].astype(np.int32) * SKETCH
                sketches = pa.ListArray.from_arrays(pa.array(ends), pa.array(sketch.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(size), pa.array(node.view(np.int64), mask=size == 0), signatures, sketches],
                    ["doc_id", "key", "n_shingles", "node", "signatures", "sketch"],
                )

    return profile


def _set_reader(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The full sets of the wanted nodes, each once."""
        seen: set[int] = set()
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                row, shingle, _, node = _sets(part.column("text"), width)
                node = node.view(np.int64)
                take = []
                for i in np.flatnonzero(node == part.column("node").to_numpy()):
                    if (key := int(node[i])) not in seen:
                        seen.add(key)
                        take.append(i)
                taken = pa.array(take, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node).take(taken), _lists(row, shingle, b - a).take(taken), part.column("places").take(taken)], ["node", "shingles", "places"]
                )

    return read


def _with_sets(docs: DataFrame, nodes: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """``placed(node, ...)`` with each node's full set of ``shingles``, built from
    one document that has it."""
    columns = [c for c in placed.columns if c != "node"]
    wanted = placed.groupBy("node").agg(F.collect_list(F.struct(*columns)).alias("places")).join(nodes.select("node", "key"), "node")
    wanted = stored(wanted, "shingle-places")
    near = likely_rows(docs.select("key", "text"), F.col("key"), wanted, F.col("key"))
    schema = wanted.select("node", F.array(F.lit(0).cast("long")).alias("shingles"), "places").schema
    read = near.join(wanted, "key").mapInArrow(_set_reader(width), schema)
    return read.select("node", "shingles", F.explode("places").alias("place")).select("node", "shingles", "place.*")


def _least_agreement(filled, percent: int, root):
    """How many of the ``filled`` sketch bytes agree at least in a similar pair.

    About ``percent`` of them do.  A similar pair falls this many deviations
    short less than once in a billion."""
    share = percent / 100
    return share * filled - DEVIATIONS * root(share * (1 - share) * filled)


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(node, pivot)`` whose sketches are alike."""

    def bytes_where(test):
        return F.size(F.filter(F.zip_with("sketch", "pivot_sketch", test), lambda holds: holds))

    agree, filled = bytes_where(lambda x, y: (x == y) & (x != 0)), bytes_where(lambda x, y: (x != 0) | (y != 0))
    own = sketches.select(F.col("node").alias("pivot"), F.col("sketch").alias("pivot_sketch"))
    both = pairs.join(sketches, "node").join(own, "pivot")
    return both.where(agree >= _least_agreement(filled, percent, F.sqrt)).select("node", "pivot")


def _links_to_pivots(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` of the pairs ``(node, pivot)``, one for each node, whose
    full sets are similar.  A pivot's set goes to every block of its members."""
    blocks = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    members = pairs.join(blocks, "pivot").select("node", "pivot", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    own = blocks.select(F.col("pivot").alias("node"), "pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    sets = _with_sets(docs, nodes, members.unionByName(own), width)
    family = Window.partitionBy("pivot", "block").orderBy((F.col("node") != F.col("pivot")))
    both = sets.withColumn("first", F.first("shingles").over(family)).where("node != pivot")
    common = F.size(F.array_intersect("shingles", "first"))
    return both.where(100 * common >= percent * (F.size("shingles") + F.size("first") - common)).select(F.col("node").alias("a"), F.col("pivot").alias("b"))


def _likely_members(percent: int):
    def select(members: pa.Table) -> pa.Table:
        """Members of two blocks whose sketch is like one of another component."""
        n, component = len(members), members["component"].to_numpy()
        if (component == component[0]).all():
            return members.slice(0, 0).drop_columns("sketch")
        sketch = np.ascontiguousarray(members["sketch"].combine_chunks().flatten().to_numpy().reshape(n, SKETCH).T)
        agree, filled = np.zeros((n, n), np.int32), np.zeros((n, n), np.int32)
        step = 1 + 1_000_000 // n**2  # bytes of the sketch compared at once
        for first in range(0, SKETCH, step):
            x, y = sketch[first : first + step, :, None], sketch[first : first + step, None, :]
            agree += ((x == y) & (x != 0)).sum(axis=0, dtype=np.int32)
            filled += ((x != 0) | (y != 0)).sum(axis=0, dtype=np.int32)
        likely = agree >= _least_agreement(filled, percent, np.sqrt)
        likely &= component[:, None] != component
        return members.filter(pa.array(likely.any(axis=1))).drop_columns("sketch")

    return select


def linker(percent: int):
    def link(members: pa.Table) -> pa.Table:
        """Links between the components of two blocks, one for each member at most."""
        component = members["component"].to_numpy()
        n, joined = len(component), np.arange(len(component))
        if (component != component[0]).any():
            sets = members["shingles"].combine_chunks()
            size = np.diff(sets.offsets.to_numpy())
            row = np.repeat(np.arange(n), size)
            _, column, held = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
            shared = held > 1
            row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            common = np.zeros((n, n), np.int64)
            for first in range(0, int(shared.sum()), COLUMNS):
                a, b = np.searchsorted(column, [first, first + COLUMNS])
                has = np.zeros((n, COLUMNS), np.float32)
                has[row[a:b], column[a:b] - first] = 1
                common += (has @ has.T).astype(np.int64)
            near = 100 * common >= percent * (size[:, None] + size - common)
            np.fill_diagonal(near, True)
            while True:
                least = np.where(near, joined, n).min(axis=1)
                if (least == joined).all():
                    break
                joined = least
        moved = component != component[joined]
        return pa.table({"a": component[moved], "b": component[joined][moved]})

    return link


def meeting_blocks(members: DataFrame) -> DataFrame:
    """``(pivot, low, high, node, component)``: each family's members dealt into
    blocks, and each block of the members not joined to the pivot placed with
    every other one.  ``low`` and ``high`` name the two blocks that meet."""
    blocks = lambda side: F.ceil(F.greatest(F.sum(side.cast("int")) / BLOCK_SETS, F.sum(F.when(side, F.col("size").cast("long"))) / BLOCK_SHINGLES))
    dealt = members.groupBy("pivot").agg(blocks(~F.col("joined")).alias("others"), blocks(F.col("joined")).alias("joined_blocks"))
    dealt = dealt.where("others > 0")  # the pivot itself is always joined
    block = F.when(F.col("joined"), F.expr("others + pmod(xxhash64(node, 1), joined_blocks)")).otherwise(F.expr("pmod(xxhash64(node, 1), others)"))
    meets = F.when(F.col("joined"), F.col("others")).otherwise(F.col("others") + F.col("joined_blocks"))
    placed = members.join(dealt, "pivot").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
    return placed.select("pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component")


def _family_links(groups: DataFrame, sketches: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between components that still share a group.

    A family's members that are joined to its pivot are not compared with each
    other.  Both sides are dealt into blocks by their measured size, and each
    block of the others meets every block of the family under its own key.  Only
    members with a like sketch in the other components bring their full sets."""
    pivot = F.min(F.struct(F.xxhash64("node"), "node", "component")).over(Window.partitionBy("signature"))
    members = groups.withColumn("pivot", pivot).select(
        F.col("pivot.node").alias("pivot"), "node", "size", "component", (F.col("component") == F.col("pivot.component")).alias("joined")
    )
    members = stored(members.distinct(), "shingle-families")
    placed = meeting_blocks(members)
    two_blocks = ["pivot", "low", "high"]
    likely = placed.join(sketches, "node").select(*placed.columns, "sketch")
    likely = stored(likely.groupBy(*two_blocks).applyInArrow(_likely_members(percent), placed.schema), "shingle-likely")
    held = _with_sets(docs, nodes, likely, width).select(*two_blocks, "component", "shingles")
    return held.groupBy(*two_blocks).applyInArrow(linker(percent), "a long, b long").distinct()


def relabel(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components of the nodes after ``links`` between present components."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("key"))
    found = connected_components(ends.select("id").distinct(), ends).withColumnRenamed("component", "target")
    if labels is None:
        return found.select(F.col("id").alias("node"), F.col("target").alias("component"))
    merged = labels.join(found.withColumnRenamed("id", "component"), "component", "full")
    return merged.select(F.coalesce("node", "component").alias("node"), F.coalesce("target", "component").alias("component"))


def similar_documents(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  A null or wordless text has no shingles and no links; rows
    with the same text always belong together; other columns are ignored."""
    # Rows without a doc_id are told apart by their text.
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    profile = stored(docs.mapInArrow(_profiler(width, percent), PROFILE), "shingle-profile")
    nodes = profile.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"))

    group = Window.partitionBy("signature")
    rows = profile.select(F.explode("signatures").alias("signature"), "node", F.col("n_shingles").cast("int").alias("size"))
    shared = (
        rows.withColumns({"low": F.min("node").over(group), "high": F.max("node").over(group)})
        .where("low < high")
        .select("signature", "node", "size")
        .dropDuplicates(["signature", "node"])
    )
    open_groups = stored(shared, "shingle-groups")
    sketches = profile.where("size(sketch) > 0").select("node", "sketch").join(open_groups.select("node").distinct(), "node", "left_semi")
    sketches = stored(sketches.dropDuplicates(["node"]), "shingle-sketches")

    # One order of nodes for all groups, so that groups of one family have the same pivot.
    pivot = F.min(F.struct(F.xxhash64("node"), "node", "size")).over(group)
    pairs = open_groups.withColumn("pivot", pivot).where(
        (F.col("node") != F.col("pivot.node")) & (100 * F.least("size", "pivot.size") >= percent * F.greatest("size", "pivot.size"))
    )
    likely = _likely(pairs.select("node", F.col("pivot.node").alias("pivot")).distinct(), sketches, percent)
    likely = likely.groupBy("node").agg(F.min(F.struct(F.xxhash64("pivot"), "pivot")).alias("first")).select("node", "first.pivot")
    links = _links_to_pivots(docs, nodes, stored(likely, "shingle-pairs"), width, percent)
    labels = stored(relabel(None, stored(links, "shingle-links")), "shingle-components")

    moved = open_groups.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    still = moved.withColumns({"low": F.min("component").over(group), "high": F.max("component").over(group)})
    links = stored(_family_links(still.where("low < high").drop("low", "high"), sketches, docs, nodes, width, percent), "shingle-links")
    labels = stored(relabel(labels, links), "shingle-components")

    placed = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select("node", "component_id")
    return profile.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents_job(spark, source_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))

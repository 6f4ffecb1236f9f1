"""Passages that repeat across documents, found by MinHash banding of paragraphs.

Line breaks don't bound a copied passage, so paragraphs are cut by content: a
cut follows a word pair whose hash is the largest within a few words either
way.  A passage is thus cut alike wherever it stands, but for its two ends.

Each paragraph's set of word shingles gives one MinHash value per band.
Paragraphs that collide in a band are verified by the exact Jaccard similarity
of their sets, first with the band's smallest one (the pivot), then those not
joined to it with all others; equal and similar paragraphs form components.  Of a component,
the paragraphs of the document with the smallest doc_id stay; those of other
documents are repeats.

A passage's ends, and paragraphs with a changed word, can lack a match.  So each
run of repeats is extended both ways, word by word, as far as the text of the
document that keeps it goes on alike; a few changed words are crossed when equal
ones follow.  Extended runs that touch are one passage, and passages with enough
words are removed.

With one row per band, a pair of similarity s collides with probability
1 - (1 - s)^bands: 0.984 at 0.75 and 0.999 at 0.9 for three bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.ngram_jaccard import linker, meeting_blocks, relabel
from orderlake.llm.storage import likely_rows, stored
from orderlake.llm.words import U64, Words, distinct_pairs, mix, slices, words_of

REACH = 6  # words either way that a cut's hash must exceed
MIN_WORDS = 25  # words in a passage that is removed
CHANGED = 3  # changed words in a row, in either text, that an extension crosses
RESUMED = 4  # equal words that must follow them
OWN, KEPT = ["doc_id", "n_chars", "at"], ["kept_id", "kept_chars", "kept_at"]  # a place in a text, and its like in the text that keeps the passage
SIDE = [*OWN, *KEPT, "run", "least", "edge", "next"]
NEAR = 40  # words from a run's last paragraph on that are compared first; the rest only if these don't end the passage


def _paragraphs(words: Words) -> np.ndarray:
    """Index of the first word of every paragraph."""
    n = len(words.row)
    if not n:
        return np.zeros(0, int)
    opens = np.r_[True, words.row[1:] != words.row[:-1]]
    pair = mix(words.hash ^ np.r_[U64(0), words.hash[:-1]] * U64(3)) >> U64(1)
    pair[opens] = 0
    highest = pair > 0
    for k in range(1, REACH + 1):
        same = words.row[k:] == words.row[:-k]
        highest[k:] &= ~same | (pair[k:] > pair[:-k])
        highest[:-k] &= ~same | (pair[:-k] >= pair[k:])
    return np.flatnonzero(opens | np.r_[False, highest[:-1]])


def _shingle_sets(words: Words, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``(paragraph, shingle)``; a short paragraph is one shingle."""
    size = np.diff(np.r_[first, len(words.row)])
    paragraph = np.repeat(np.arange(len(first)), size)
    left = np.repeat(first + size, size) - np.arange(len(words.row))
    total = np.zeros(len(words.row), U64)
    for k in range(width):
        reached = np.flatnonzero(left > k)
        total[reached] = mix(total[reached] + words.hash[reached + k] + U64(k))
    whole = (left >= width) | (left == np.repeat(size, size))
    return distinct_pairs(paragraph[whole], total[whole])


def _identities(sets: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    paragraph, shingle = sets
    start = np.flatnonzero(np.r_[True, paragraph[1:] != paragraph[:-1]]) if len(paragraph) else np.zeros(0, int)
    return start, mix(np.add.reduceat(mix(shingle), start)) if len(start) else np.zeros(0, U64)


def _bander(width: int, bands: int):
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct paragraphs of a slice of texts, once for each band, with the
        smallest and largest doc_id that holds them."""
        for batch in batches:
            for a, b in slices(batch.column("text")):
                words = words_of(batch.column("text")[a:b], lower=True)
                first = _paragraphs(words)
                if not len(first):
                    continue
                sets = _shingle_sets(words, first, width)
                start, node = _identities(sets)
                node, at, kind = np.unique(node, return_index=True, return_inverse=True)
                ids = batch.column("doc_id")[a:b].to_numpy()[words.row[first]]
                order = np.lexsort((ids, kind))
                ends = np.r_[0, np.cumsum(np.bincount(kind))]
                low, high = ids[order[ends[:-1]]], ids[order[ends[1:] - 1]]
                for k in range(bands):
                    least = np.minimum.reduceat(mix(sets[1] ^ mix(np.array([k + 1], U64))), start)[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(least.view(np.int64)), pa.array(node.view(np.int64)), pa.array(low), pa.array(high)], ["band", "node", "low", "high"]
                    )

    return band


def _placer(width: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every paragraph's place, in code points and in words from the start of its text."""
        for batch in batches:
            for a, b in slices(batch.column("text")):
                words = words_of(batch.column("text")[a:b], lower=True)
                first = _paragraphs(words)
                if not len(first):
                    continue
                _, node = _identities(_shingle_sets(words, first, width))
                points = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
                row = words.row[first]
                zero = points[words.text_start]
                begin = points[words.start[first]] - zero[row]
                length = np.diff(np.r_[zero, points[-1]])
                end = np.r_[begin[1:], 0]
                last = np.r_[row[1:] != row[:-1], True]
                end[last] = length[row[last]]
                count = np.diff(np.r_[first, len(words.row)])
                word = first - np.r_[0, np.cumsum(words.counts())][row]
                ids = batch.column("doc_id")[a:b].take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), ids, *(pa.array(c.astype(np.int32)) for c in (length[row], begin, end, count, word))],
                    ["node", "doc_id", "n_chars", "start", "end", "words", "word"],
                )

    return place


def _set_reader(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                words = words_of(batch.column(0)[a:b], lower=True)
                sets = _shingle_sets(words, _paragraphs(words), width)
                start, node = _identities(sets)
                offsets = pa.array(np.r_[start, len(sets[0])].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(sets[1].view(np.int64)))], ["node", "shingles"]
                )

    return read


def _member_linker(percent: int):
    link = linker(percent)

    def link_members(members: pa.Table) -> pa.Table:
        """Links between the components of two blocks.  A member most of whose
        shingles are its own resembles no other and is left out first."""
        sets = members["shingles"].combine_chunks()
        size = np.diff(sets.offsets.to_numpy())
        _, column, held = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = np.bincount(np.repeat(np.arange(len(size)), size), weights=held[column] > 1, minlength=len(size))
        likely = members.filter(pa.array(100 * shared >= percent * size))
        return link(likely) if len(likely) else pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})

    return link_members


def _links_beside_pivots(pairs: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between components whose paragraphs collide in a band,
    but are not both similar to its pivot."""
    sized = sets.select("node", F.size("shingles").alias("size")).join(labels, "node", "left")
    sized = sized.withColumn("component", F.coalesce("component", "node"))
    own = sized.select(F.col("node").alias("pivot"), F.col("component").alias("pivot_component"))
    members = pairs.union(pairs.select(F.col("pivot").alias("node"), "pivot").distinct()).join(sized, "node").join(own, "pivot")
    members = members.withColumn("joined", F.col("component") == F.col("pivot_component")).drop("pivot_component")
    # The pivot has met all others; two of them must be left for a new pair.
    more = members.groupBy("pivot").agg(F.count("*").alias("n"), F.min("joined").alias("all_joined")).where("n > 2 and not all_joined")
    members = stored(members.join(more.select("pivot"), "pivot", "left_semi"), "paragraph-families")
    held = meeting_blocks(members).join(sets, "node").select("pivot", "low", "high", "component", "shingles")
    return held.groupBy("pivot", "low", "high").applyInArrow(_member_linker(percent), "a long, b long").distinct()


def _similar_nodes(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of all paragraphs that are similar to another one
    under the same pivot, from ``pairs(node, pivot)`` and ``sets(node, shingles)``."""
    common = F.size(F.array_intersect("shingles", "pivot_shingles"))
    union = F.size("shingles") + F.size("pivot_shingles") - common
    links = stored(
        pairs.join(sets, "node")
        .join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
        .where(100 * common >= percent * union)
        .select(F.col("pivot").alias("a"), F.col("node").alias("b")),
        "paragraph-links",
    )
    labels = stored(relabel(None, links), "paragraph-components")
    return relabel(labels, stored(_links_beside_pivots(pairs, sets, labels, percent), "paragraph-links"))


def _beside(reach: int | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words after each place ``at`` of a text, or before each place
        ``-1 - at``, nearest first: hashes and the far ends in code points.  Half a
        hash will do, since words are compared with those at one other place."""
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                texts = list(zip(part.column("doc_id").to_pylist(), part.column("place_chars").to_pylist()))
                new = [t not in seen and not seen.add(t) for t in texts]
                part = part.filter(pa.array(new, pa.bool_()))
                words = words_of(part.column("text"), lower=True)
                points = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
                zero = points[words.text_start]
                length = np.diff(np.r_[zero, points[-1]])
                begin = points[words.start]
                places = part.column("places")
                row, at = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy()), places.flatten().to_numpy()
                back = at < 0
                first = np.r_[0, np.cumsum(words.counts())]
                # Of a text's words, those from this one on start at the place or later.
                word = np.searchsorted(begin, zero[row] + np.where(back, -1 - at, at))
                word = np.clip(word, first[row], first[row + 1])
                size = np.where(back, word - first[row], first[row + 1] - word)
                held = np.minimum(size, reach) if reach else size
                offsets = np.r_[0, np.cumsum(held)]
                step = np.arange(offsets[-1]) - np.repeat(offsets[:-1], held)
                index = np.repeat(word, held) + np.where(np.repeat(back, held), -1 - step, step)
                stop = np.r_[begin[1:], 0][: len(begin)]
                last = first[1:][words.counts() > 0] - 1
                stop[last] = (zero + length)[words.row[last]]
                far = np.where(np.repeat(back, held), begin[index], stop[index]) - np.repeat(zero[row], held)
                offsets = pa.array(offsets.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(length[row].astype(np.int32)), pa.array(at.astype(np.int32)),
                     pa.array((word - first[row]).astype(np.int32)), pa.array(held < size),
                     pa.ListArray.from_arrays(offsets, pa.array((words.hash[index] >> U64(32)).astype(np.uint32).view(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(far.astype(np.int32)))],
                    ["doc_id", "n_chars", "at", "word", "more", "hashes", "far"],
                )

    return read


def alike(own: list[int], kept: list[int]) -> tuple[int, bool]:
    """How many of the words ``own`` go on as ``kept`` does, and whether longer
    lists could change that."""
    i = j = 0
    skips = sorted(((x, y) for x in range(CHANGED + 1) for y in range(CHANGED + 1) if x or y), key=lambda s: (max(s), sum(s)))
    while True:
        while i < len(own) and j < len(kept) and own[i] == kept[j]:
            i, j = i + 1, j + 1
        for x, y in skips:
            ahead = own[i + x : i + x + RESUMED]
            if len(ahead) == RESUMED and ahead == kept[j + y : j + y + RESUMED]:
                i, j = i + x, j + y
                break
        else:
            return i, min(len(own) - i, len(kept) - j) < CHANGED + RESUMED


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, kept, far = (batch.column(c) for c in ("hashes", "kept_hashes", "far"))
        words, ends, unsure = [], [], []
        for i, (at, more, least, edge, following) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("at", "more", "least", "edge", "next")))):
            n, open_end = alike(own[i].as_py(), kept[i].as_py()) if len(own[i]) and len(kept[i]) else (0, False)
            ends.append(far[i][n - 1].as_py() if n > least else edge)
            n = max(n, least)
            words.append(-n if at < 0 else n)
            # From the next run with the same keeper on, that run's own extension goes further; from the text's last gap on, nothing is left to find.
            met = following is not None and (ends[-1] <= following if at < 0 else ends[-1] >= following)
            unsure.append(open_end and more and not met)
        word = pa.array(batch.column("word").to_numpy() + np.array(words, np.int32))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in SIDE), word, pa.array(ends, pa.int32()), pa.array(unsure, pa.bool_())], [*SIDE, "word", "end", "unsure"]
        )


def _extended(docs: DataFrame, sides: DataFrame) -> DataFrame:
    """``sides`` with ``word`` and ``end``: where the passage beside each ends,
    as a number of words and of code points from the start of the text."""
    done = None
    for reach in (NEAR, 5 * NEAR, None):
        own, kept = sides.select(*OWN), sides.select(*(F.col(k).alias(c) for k, c in zip(KEPT, OWN)))
        places = own.union(kept).groupBy("doc_id", "n_chars").agg(F.collect_set("at").alias("places"))
        places = stored(places.withColumnsRenamed({"doc_id": "place_id", "n_chars": "place_chars"}), "passage-places")
        # A merge join brings rows of one document into one task, which reads only one of them.
        texts = likely_rows(docs, F.col("doc_id"), places, F.col("place_id")).join(places.hint("merge"), (F.col("doc_id") == F.col("place_id")) & (F.length("text") == F.col("place_chars")))
        schema = "doc_id long, n_chars int, at int, word int, more boolean, hashes array<int>, far array<int>"
        beside = stored(texts.select("doc_id", "place_chars", "text", "places").mapInArrow(_beside(reach), schema), "passage-sides")
        kept = beside.select(*(F.col(c).alias(k) for k, c in zip(KEPT, OWN)), F.col("hashes").alias("kept_hashes"), F.col("more").alias("kept_more"))
        both = sides.join(beside, OWN).join(kept, KEPT).withColumn("more", F.col("more") | F.col("kept_more")).drop("kept_more")
        schema = "doc_id long, n_chars int, at int, kept_id long, kept_chars int, kept_at int, run int, least int, edge int, next int, word int, end int, unsure boolean"
        found = stored(both.mapInArrow(_extend, schema), "passage-ends")
        sure = found.where("not unsure")
        done = sure if done is None else done.union(sure)
        sides = found.where("unsure").select(*SIDE)
    return done.drop("unsure")


def repeated_passages(docs: DataFrame, percent: int = 75, width: int = 5, bands: int = 3, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, n_chars, start, end, words, first_doc_id)``: every repeated
    passage with at least ``min_words`` words, in code points of the
    document's text, and the document that keeps the passage.

    Null and empty texts have none.  Rows without a doc_id are left out.  Rows
    with the same doc_id and text count as one document.  What
    repeats only within one document stays."""
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # First only which paragraphs there are; their places are read later, for those that repeat.
    group = Window.partitionBy("band")
    banded = docs.mapInArrow(_bander(width, bands), "band long, node long, low long, high long").repartition("band")
    shared = (
        banded.groupBy("band", "node")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumns({"pivot": F.min("node").over(group), "other": F.max("node").over(group)})
        .where("pivot < other or low < high")
        .select("node", "pivot", "low", (F.col("low") < F.col("high")).alias("copied"))
    )
    shared = stored(shared, "paragraph-bands")

    pairs = stored(shared.where("node != pivot").select("node", "pivot").distinct(), "paragraph-pairs")
    ends = pairs.select(F.explode(F.array("node", "pivot")).alias("node")).distinct()
    holders = stored(shared.select("node", "low").join(ends, "node", "left_semi").select(F.col("low").alias("doc_id")).distinct(), "paragraph-holders")
    held = likely_rows(docs, F.col("doc_id"), holders, F.col("doc_id")).join(holders, "doc_id", "left_semi")
    sets = held.select("text").mapInArrow(_set_reader(width), "node long, shingles array<long>")
    sets = stored(sets.join(ends, "node", "left_semi").dropDuplicates(["node"]), "paragraph-sets")
    labels = _similar_nodes(pairs, sets, percent)

    copied = shared.where("copied").select("node").distinct()
    wanted = copied.join(labels, "node", "full").select("node", F.coalesce("component", "node").alias("component"))
    wanted = stored(wanted, "paragraph-wanted")
    places = docs.mapInArrow(_placer(width), "node long, doc_id long, n_chars int, start int, end int, words int, word int")
    places = likely_rows(places, F.col("node"), wanted, F.col("node")).join(wanted, "node").distinct()
    places = stored(places.drop("node").withColumnRenamed("component", "node"), "paragraph-places")

    place = F.struct("doc_id", "n_chars", "start", "end")
    keeper = places.groupBy("node").agg(F.min(place).alias("keeper"), F.max("doc_id").alias("last")).where("keeper.doc_id < last")
    repeats = places.join(keeper, "node").where("doc_id != keeper.doc_id")
    text = Window.partitionBy("doc_id", "n_chars").orderBy("start")
    follows = (F.lag("end").over(text) == F.col("start")) & (F.lag("keeper.doc_id").over(text) == F.col("keeper.doc_id"))
    runs = (
        repeats.withColumn("apart", (~F.coalesce(follows, F.lit(False))).cast("int"))
        .withColumn("run", F.sum("apart").over(text))
        .groupBy("doc_id", "n_chars", "run")
        .agg(F.min(F.struct("start", "end", "words", "word", "keeper")).alias("first"), F.max(F.struct("start", "end", "words", "word", "keeper")).alias("last"))
    )
    same = Window.partitionBy("doc_id", "n_chars", "first.keeper.doc_id").orderBy("first.start")
    previous, following = F.lag(F.struct("first", "last")).over(same), F.lead(F.struct("first", "last")).over(same)
    in_order = lambda a, b: a.last.keeper.end <= b.first.keeper.start
    here = F.struct("first", "last")
    runs = runs.withColumns({
        "previous": F.when(in_order(previous, here), previous.last.end), "following": F.when(in_order(here, following), following.first.start)
    })
    # Beyond the first gap and the last one, a text consists of repeats alone, so no run needs extending there.
    whole = Window.partitionBy("doc_id", "n_chars")
    in_text = whole.orderBy("first.start")
    runs = runs.withColumns({
        "after_gap": F.when(F.coalesce(F.lag("last.end").over(in_text) < F.col("first.start"), F.lit(True)), F.col("first.start")),
        "before_gap": F.when(F.coalesce(F.lead("first.start").over(in_text) > F.col("last.end"), F.lit(True)), F.col("last.end")),
    }).withColumns({
        "head": F.when(F.min("first.start").over(whole) == 0, F.min("before_gap").over(whole)).otherwise(0),
        "tail": F.when(F.max("last.end").over(whole) == F.col("n_chars"), F.max("after_gap").over(whole)).otherwise(F.col("n_chars")),
    })
    runs = stored(runs.drop("run", "after_gap", "before_gap"), "passage-runs")

    # The outer paragraphs are compared anew from their inner ends, since those
    # that are only similar can end at other words.  Places to read back from
    # are given as -1 - place.
    before = "-1 - first.end", "first.keeper.doc_id", "first.keeper.n_chars", "-1 - first.keeper.end", "first.start", "first.words", "first.start", "greatest(previous, head)"
    after = "last.start", "last.keeper.doc_id", "last.keeper.n_chars", "last.keeper.start", "first.start", "last.words", "last.end", "least(following, tail)"
    sides = [
        runs.where(open_side).selectExpr(*OWN[:2], *(f"{c} as {name}" for c, name in zip(side, SIDE[2:])))
        for side, open_side in ((before, "first.start > head"), (after, "last.end < tail"))
    ]
    ends = _extended(docs, stored(sides[0].union(sides[1]), "passage-edges")).select("doc_id", "n_chars", "run", "kept_id", "end", "word")
    for end, word in (("first.start", "first.word"), ("last.end", "last.word + last.words")):
        ends = ends.union(runs.selectExpr("doc_id", "n_chars", "first.start", "first.keeper.doc_id", end, word))
    extended = ends.groupBy("doc_id", "n_chars", "run").agg(
        F.min("end").alias("start"), F.max("end").alias("end"), F.min("word").alias("word"), F.max("word").alias("next_word"), F.min("kept_id").alias("keeper")
    )
    earlier = text.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.max("end").over(earlier) < F.col("start"), F.lit(True)).cast("int")
    return (
        extended.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "n_chars", "run")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max("next_word") - F.min("word")).cast("long").alias("words"), F.min("keeper").alias("first_doc_id"),
        )
        .where(F.col("words") >= min_words)
        .drop("run")
    )


def without_repeats(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.  A document of which
    nothing is left goes; all others, null and empty texts included, stay."""
    spans = repeated_passages(docs, **settings)
    cuts = spans.groupBy("doc_id", "n_chars").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = stored(cuts.select(F.col("doc_id").alias("cut_id"), F.col("n_chars").alias("cut_chars"), "cuts"), "paragraph-cuts")
    # Text between the cuts: from each cut's end to the next one's start.
    begins = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c.end))
    stops = F.concat(F.transform("cuts", lambda c: c.start), F.array(F.col("cut_chars")))
    between = F.zip_with(begins, stops, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    left = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.concat_ws("", between))
    joined = docs.join(cuts, (docs.doc_id == cuts.cut_id) & (F.length("text") == cuts.cut_chars), "left")
    kept = joined.withColumn("text", left).where(F.col("cuts").isNull() | (F.trim("text") != ""))
    return kept.select(*docs.columns)


def repeated_passages_job(spark, source_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))

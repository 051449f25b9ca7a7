"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is a set of five-word shingles. Each shingle is a Poisson process whose rate is its weight;
every arrival claims one register of the signature if it comes earlier than what the register holds. A
shingle is done as soon as its next arrival is later than all registers, so long documents cost little
more than one arrival per shingle. Two signatures agree in a register with the probability Jaccard
similarity of their documents. All shingles of a set weigh the same, however often a text repeats
them, so that this is the very similarity that the exact comparison measures.

Copies with the same words are folded into one document first. Signatures are cut into bands, and
documents are sorted by band, so that near duplicates become neighbours: each is paired with
its neighbour and with the first of its run, which keeps the number of pairs in proportion to the
documents, however large a group of copies is. Where four or more documents share a band and are
not of one class yet, their rarest shingles tell which classes can have similar members, and those are
compared whole. The Jaccard similarity of the shingle sets themselves decides, and connected documents
form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.components import FEW, connected_components
from terraloom.llm.storage import written
from terraloom.llm.textarrays import (code_points, map_texts, mix, slices, span_hashes,
                                      window_hashes, word_spans)

SHINGLE = 5
SIMILAR_FROM = 0.8
REGISTERS, ROWS = 80, 4
# Registers that must agree before a pair's texts are compared: four and a half standard
# deviations below what pairs at SIMILAR_FROM show.
LEAST_AGREEMENT = int(REGISTERS * 0.6)
# Texts of either side that a task compares at a time between classes, and shingles of them at a time.
BLOCK, COLUMNS = 64, 65_536
# Documents are compared by rare shingles within steps of size, each this much larger than the last.
SIZE_STEP = 1.02


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of every shingle, and two 64-bit digests of each text's words.

    A text of fewer than five words is one shingle; a text without words has none and digest 0.
    """
    codes, text_starts = code_points(texts)
    starts, ends = word_spans(codes)
    words = span_hashes(codes, starts, ends)
    bounds = np.searchsorted(starts, text_starts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    hashes = window_hashes(words, SHINGLE)
    at = np.flatnonzero(text[:len(hashes)] == text[SHINGLE - 1:][:len(hashes)])
    place = (np.arange(len(words)) - bounds[text]).astype(np.uint64)
    digests = np.zeros((2, len(texts)), np.uint64)
    some = np.flatnonzero(np.diff(bounds))
    for k in (0, 1):
        if len(some):
            digests[k, some] = np.add.reduceat(
                mix(words ^ mix(place * np.uint64(2) + np.uint64(k + 1))), bounds[some])
    short = some[np.diff(bounds)[some] < SHINGLE]
    return np.append(text[at], short), np.append(hashes[at], digests[0, short]), digests


def signatures(text: np.ndarray, hashes: np.ndarray, texts: int,
               weight: np.ndarray | None = None) -> np.ndarray:
    """ProbMinHash signatures, one row of REGISTERS 32-bit values for each text.

    `weight` holds the rate of each row's process, by default 1. Of equal rows only the first counts.
    """
    first = np.flatnonzero(~pd.Series(hashes ^ mix(text.astype(np.uint64) + np.uint64(1))).duplicated())
    text, hashes = text[first], hashes[first]
    weight = np.ones(len(first)) if weight is None else weight[first]
    earliest = np.full(texts * REGISTERS, np.inf)
    signature = np.zeros(texts * REGISTERS, np.uint32)
    time, arrival, ahead = np.zeros(len(text)), 0, 1
    while len(text):
        # the next `ahead` arrivals of every process that is not done
        steps = np.arange(arrival, arrival + ahead, dtype=np.uint64)
        noise = mix(hashes[:, None] + mix(steps + np.uint64(77))[None, :])
        gaps = -np.log(((noise >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53)
        times = time[:, None] + np.cumsum(gaps, axis=1) / weight[:, None]
        register = text[:, None] * REGISTERS + (mix(noise) % REGISTERS).astype(np.int64)
        np.minimum.at(earliest, register.ravel(), times.ravel())
        owner, place = np.nonzero(times == earliest[register])
        signature[register[owner, place]] = (hashes[owner] >> np.uint64(32)).astype(np.uint32)
        time, arrival = times[:, -1], arrival + ahead
        last = earliest.reshape(texts, REGISTERS).max(axis=1)
        active = np.flatnonzero(time < last[text])
        text, hashes, weight, time = text[active], hashes[active], weight[active], time[active]
        ahead = int(np.clip(100_000 // max(1, len(text)), 1, 64))
    return signature.reshape(texts, REGISTERS)


def _sketch(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
    text, hashes, digests = shingles(texts)
    table = signatures(text, hashes, len(texts)).view(np.int32).ravel()
    places = pa.array(np.arange(0, len(table) + 1, REGISTERS, dtype=np.int32))
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id").cast(pa.int64()), *map(pa.array, digests.view(np.int64)),
         pa.ListArray.from_arrays(places, pa.array(table))],
        ["doc_id", "words_1", "words_2", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each band: its hash, and the registers after it to sort equal ones by."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        table = batch.column("signature").flatten().to_numpy().view(np.uint32)
        table = table.reshape(-1, REGISTERS).astype(np.uint64)
        for band in range(REGISTERS // ROWS):
            own = np.roll(table, -band * ROWS, axis=1)
            key = window_hashes(own[:, :ROWS].ravel(), ROWS)[::ROWS]
            following = (own[:, ROWS] << np.uint64(32)) | own[:, ROWS + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(key + np.uint64(band)).view(np.int64)),
                 pa.array(following.view(np.int64)), pa.array(ids)], ["band", "following", "doc_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs among the sorted rows of a partition, and its first and last row.

    Pairs have edge 0. The first row has edge 1 and the first of the last run edge 2, with the band
    as b.
    """
    part = TaskContext.get().partitionId()
    last = leader = None
    names = ["part", "edge", "a", "b"]
    for batch in batches:
        if not batch.num_rows:
            continue
        band, ids = (batch.column(c).to_numpy() for c in ("band", "doc_id"))
        if last is None:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, (part, 1, int(ids[0]), int(band[0]))))], _PAIRS)
            last = leader = (band[0], ids[0])
            band, ids = band[1:], ids[1:]
        before_band, before = np.append(last[0], band[:-1]), np.append(last[1], ids[:-1])
        same = band == before_band
        # the place of each row's run start; 0 is the run carried over from the last batch
        run = np.maximum.accumulate(np.where(same, 0, np.arange(1, len(band) + 1)))
        heads = np.append(leader[1], ids)[run]
        a = np.concatenate([before[same], heads[same]])
        b = np.concatenate([ids[same], ids[same]])
        pairs = np.unique(np.stack([a, b])[:, a != b], axis=1)
        if pairs.size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(pairs.shape[1], k, np.int32)) for k in (part, 0)]
                + [pa.array(pairs[0]), pa.array(pairs[1])], schema=_PAIRS)
        if len(band):
            last, leader = (band[-1], ids[-1]), (band[-1], heads[-1])
    if last is not None:
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, (part, 2, int(leader[1]), int(leader[0]))))], _PAIRS)


_PAIRS = pa.schema([("part", pa.int32()), ("edge", pa.int32()), ("a", pa.int64()),
                    ("b", pa.int64())])


def _similar(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose shingle sets have a Jaccard similarity of at least `least`."""
    for batch in batches:
        left, right = (batch.column(c).to_pylist() for c in ("text_a", "text_b"))
        for begin, end in slices([x + y for x, y in zip(left, right)]):
            n = end - begin
            text, hashes, _ = shingles(left[begin:end] + right[begin:end])
            side = text >= n
            # both sides under the pair's number: shared shingles then stand next to each other
            pair = text - n * side
            order = np.lexsort((side, hashes, pair))
            pair, hashes, side = pair[order], hashes[order], side[order]
            new = np.ones(len(pair), bool)
            new[1:] = (pair[1:] != pair[:-1]) | (hashes[1:] != hashes[:-1]) | (side[1:] != side[:-1])
            pair, hashes = pair[new], hashes[new]
            shared = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])],
                                 minlength=n)
            alike = shared >= least * np.maximum(1, np.bincount(pair, minlength=n) - shared)
            yield pa.RecordBatch.from_arrays(
                [c.slice(begin, n).filter(pa.array(alike)) for c in batch.columns[:2]], ["a", "b"])


def _distinct_shingles(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
    """Each shingle of a text once, with the number of them as the text's size."""
    text, hashes, _ = shingles(texts)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[new], hashes[new]
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id").take(pa.array(text)), pa.array(hashes.view(np.int64)),
         pa.array(np.bincount(text, minlength=len(texts))[text])], ["doc_id", "shingle", "size"])


def band_pairs(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of neighbours and of run starts with their runs, and the pairs between partitions."""
    rows = sketches.select("doc_id", "signature").mapInArrow(
        _bands, "band long, following long, doc_id long").orderBy("band", "following", "doc_id")
    found = written(rows.mapInArrow(_neighbours, "part int, edge int, a long, b long"))
    # A band can go on in the next partition: join the start of its run there to the one here.
    # There are two such rows for each partition, whatever the size of the input.
    bridges = found.where("edge > 0").selectExpr(
        "edge", "a", "b", "lead(a) OVER (ORDER BY part, edge) AS next_a",
        "lead(b) OVER (ORDER BY part, edge) AS next_b").where(
        "edge = 2 AND b = next_b").selectExpr("a", "next_a AS b")
    return found.where("edge = 0").select("a", "b"), bridges


def agreeing(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct pairs whose signatures agree in enough registers."""
    pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").where("a < b").distinct()
    own = sketches.select("doc_id", "signature")
    agree = "aggregate(zip_with(x, y, (p, q) -> int(p = q)), 0, (n, e) -> n + e)"
    return (pairs.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b")
            .selectExpr("a", "b", f"{agree} AS agreement")
            .where(F.col("agreement") >= LEAST_AGREEMENT))


def crowded(near: DataFrame, bridges: DataFrame, classes: DataFrame) -> DataFrame:
    """Documents, with their class, in runs of four or more that hold several classes.

    Shorter runs have all their pairs among `near`. Runs that go on in another partition count as
    long and mixed.
    """
    near = near.join(classes.toDF("a", "of_a"), "a", "left").join(
        classes.toDF("b", "of_b"), "b", "left").selectExpr(
        "a", "b", "coalesce(of_a, a) != coalesce(of_b, b) AS apart")
    heads = near.groupBy("a").agg(F.count("*").alias("n"), F.max("apart").alias("mixed")).where(
        "n >= 3 AND mixed").select("a")
    heads = heads.union(bridges.select("a")).union(bridges.select("b")).distinct()
    members = heads.union(near.join(heads, "a", "left_semi").select("b")).distinct().toDF("doc_id")
    return members.join(classes.toDF("doc_id", "class"), "doc_id", "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class"))


def classes_sharing_rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """Pairs of classes (of_a, of_b) of `texts` (doc_id, class, text) with members that can be similar.

    With the shingles of every text in one order, rarest first, the first one that two texts share
    has all their shared shingles at or after its place in both. Texts of sizes n and m need
    least / (1 + least) * (n + m) of them, so a shingle at a late place only counts for small
    partners. Text that thousands of documents have in common comes last and makes no pairs.
    """
    rows = map_texts(texts.select("doc_id", "text"), _distinct_shingles,
                     "doc_id long, shingle long, size long")
    shared = rows.selectExpr("*", "count(*) OVER (PARTITION BY shingle) AS texts").where("texts > 1")
    # shingles of one text alone come before all others
    placed = shared.selectExpr(
        "doc_id", "shingle", "size", "size - count(*) OVER (PARTITION BY doc_id) - 1 + "
        "row_number() OVER (PARTITION BY doc_id ORDER BY texts, shingle) AS place")
    step = f"CAST(floor(ln(greatest(1D, {{}})) / ln({SIZE_STEP}D)) AS int)"
    placed = placed.selectExpr(
        "doc_id", "shingle", "size", f"size * {least}D - 1e-6D AS smallest",
        f"least(size / {least}D, (size - place) * {(1 + least) / least}D - size) + 1e-6D AS largest"
    ).where("largest >= smallest").selectExpr(
        "doc_id", "shingle", f"{step.format('size')} AS own",
        f"explode(sequence({step.format('smallest')}, {step.format('largest')})) AS other")
    # Classes are paired, not their members, so that a large class makes no more pairs than a small one.
    kinds = written(placed.join(texts.select("doc_id", "class"), "doc_id").select(
        "shingle", "own", "other", "class").distinct())
    return kinds.withColumnRenamed("class", "of_a").join(
        kinds.toDF("shingle", "other", "own", "of_b"), ["shingle", "own", "other"]).where(
        "of_a < of_b").select("of_a", "of_b").distinct()


def _shared_shingles(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles that each text of `left` shares with each of `right`, and the sizes of both sides' sets."""
    sides = []
    for texts in (left, right):
        parts = []
        for begin, end in slices(texts):
            text, hashes, _ = shingles(texts[begin:end])
            parts.append(pd.DataFrame({"text": text + begin, "hash": hashes}).drop_duplicates())
        sides.append(pd.concat(parts))
    common = np.intersect1d(sides[0]["hash"], sides[1]["hash"])
    shared = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, len(common), COLUMNS):
        some = common[begin:begin + COLUMNS]
        tables = []
        for side, texts in zip(sides, (left, right)):
            inside = side[side["hash"].isin(some)]
            table = np.zeros((len(texts), len(some)), np.float32)
            table[inside["text"], np.searchsorted(some, inside["hash"])] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared, *(np.bincount(side["text"], minlength=len(texts))
                     for side, texts in zip(sides, (left, right)))


def links_of_classes(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between the classes of `pairs` (of_a, of_b) that have members similar enough.

    All members of both classes are compared. The larger class of a pair is the host of the other
    one's members. Blocks of a host's members meet blocks of its guests in one task each, so that no
    task holds a whole class and no row stands for a pair of texts. A guest gives one link for each
    block of its host that holds a similar text.
    """
    members = texts.select("doc_id", "class")
    sizes = members.groupBy("class").count()
    hosts = pairs.join(sizes.toDF("of_a", "n_a"), "of_a").join(sizes.toDF("of_b", "n_b"), "of_b").selectExpr(
        "if(n_a >= n_b, of_a, of_b) AS host", "if(n_a >= n_b, of_b, of_a) AS class",
        f"greatest(n_a, n_b) DIV {BLOCK} + 1 AS rows")
    guests = written(hosts.join(members, "class").select("host", "rows", "doc_id"))
    grid = guests.groupBy("host", "rows").agg(F.expr(f"count(*) DIV {BLOCK} + 1").alias("columns"))
    tiles = grid.join(members.toDF("doc_id", "host"), "host").selectExpr(
        "doc_id", "host", "pmod(xxhash64(doc_id), rows) AS row",
        "explode(sequence(0L, columns - 1)) AS column", "false AS guest").union(
        guests.join(grid, ["host", "rows"]).selectExpr(
            "doc_id", "host", "explode(sequence(0L, rows - 1)) AS row",
            "pmod(xxhash64(doc_id), columns) AS column", "true AS guest"))

    def compare(tile: pa.Table) -> pa.Table:
        guest = tile["guest"].to_numpy()
        ids, texts = tile["doc_id"].to_numpy(), tile["text"].to_pylist()
        if guest.all() or not guest.any():
            return pa.table({"a": ids[:0], "b": ids[:0]})
        shared, hosted, visiting = _shared_shingles([texts[k] for k in np.flatnonzero(~guest)],
                                                    [texts[k] for k in np.flatnonzero(guest)])
        alike = shared >= least * (hosted[:, None] + visiting[None, :] - shared)
        found = np.flatnonzero(alike.any(axis=0))
        return pa.table({"a": ids[~guest][alike.argmax(axis=0)[found]], "b": ids[guest][found]})

    return tiles.join(texts.select("doc_id", "text"), "doc_id").groupBy(
        "host", "row", "column").applyInArrow(compare, "a long, b long")


def texts_of(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """`rows` (doc_id and more) with a text of `docs` each.

    A bounded number of rows goes to all tasks, so that the other documents' texts are not shuffled.
    """
    rows = written(rows)
    rows = F.broadcast(rows) if rows.count() <= FEW else rows
    return written(docs.where("text IS NOT NULL").join(rows, "doc_id").dropDuplicates(["doc_id"]))


def merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (node, class) after `links` (a, b) between their nodes joined some of them.

    A node that `classes` does not list is a class of its own. Only links between different
    classes go into the search for components, which mostly are few.
    """
    side = [classes.toDF(c, f"of_{c}") for c in ("a", "b")]
    apart = written(links.join(side[0], "a", "left").join(side[1], "b", "left").selectExpr(
        "coalesce(of_a, a) AS a", "coalesce(of_b, b) AS b").where("a != b").distinct())
    if apart.isEmpty():
        return classes
    groups = connected_components(apart)
    old = classes.join(groups.toDF("class", "larger"), "class", "left").selectExpr(
        "node", "coalesce(larger, class) AS class")
    new = groups.toDF("node", "class").join(classes, "node", "left_anti")
    return written(old.union(new))


def first_classes(links: DataFrame) -> DataFrame:
    """Classes of a forest: `links` has one row (a, b) for each b that is linked to a smaller a.

    Each step doubles how far up the tree a node sees. The few trees that are deeper than the steps
    reach stay in parts, which later links join.
    """
    tree = links.select(F.col("b").alias("node"), F.col("a").alias("class"))
    for _ in range(2):
        tree = written(tree.join(tree.toDF("class", "higher"), "class", "left").selectExpr(
            "node", "coalesce(higher, class) AS class"))
    return tree


def duplicate_classes(docs: DataFrame, least: float = SIMILAR_FROM) -> DataFrame:
    """Class of each row of `docs` (doc_id, text): the smallest doc_id of its near duplicates.

    Texts with the same words are copies whatever their white space. NULL texts and texts without
    words are each a class of their own. Rows that share a doc_id count as one document; rows
    without one have no class. Other columns are ignored.
    """
    own = docs.select("doc_id", "text")
    sketches = written(map_texts(own, _sketch, "doc_id long, words_1 long, words_2 long, "
                                            "signature array<int>"))
    words = ["words_1", "words_2"]
    known = sketches.where("doc_id IS NOT NULL AND (words_1 != 0 OR words_2 != 0)")
    kinds = written(known.groupBy(*words).agg(F.min("doc_id").alias("doc_id"),
                                           F.first("signature").alias("signature")))
    near, bridges = band_pairs(kinds)
    pairs = written(agreeing(near.union(bridges), kinds))
    texts = texts_of(pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id"), own)

    def verified(some: DataFrame) -> DataFrame:
        both = some.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(
            texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        return both.mapInArrow(lambda batches: _similar(batches, least), "a long, b long")

    # One partner of each document first, the smallest of those that are most surely similar, so
    # that large groups gather around few documents; then only pairs that still join two classes.
    surely = f"least(agreement, {int(REGISTERS * 0.9)})"
    likely = pairs.groupBy("b").agg(F.expr(f"max_by(a, struct({surely}, -a))").alias("a"))
    links = written(verified(likely))
    classes = merged(first_classes(links), links)
    side = [classes.toDF(c, f"of_{c}") for c in ("a", "b")]
    rest = pairs.join(side[0], "a", "left").join(side[1], "b", "left").where(
        "coalesce(of_a, a) != coalesce(of_b, b)")
    classes = merged(classes, verified(rest))
    # Large groups of copies are one class by now, so that they make no more pairs.
    members = texts_of(crowded(near, bridges, classes), own)
    if not members.isEmpty():
        hidden = classes_sharing_rare_shingles(members, least)
        classes = merged(classes, links_of_classes(hidden, members, least))
    kinds = kinds.select(*words, F.col("doc_id").alias("node")).join(classes, "node", "left").select(
        *words, F.coalesce("class", "node").alias("class"))
    found = written(known.select("doc_id", *words).join(kinds, words).groupBy("doc_id").agg(
        F.min("class").alias("class"), F.max("class").alias("other")))
    # Rows with one doc_id and different texts join the classes of those texts.
    clashes = found.where("class != other").select("class", "other")
    if not clashes.isEmpty():
        groups = connected_components(clashes.toDF("a", "b")).toDF("class", "joint")
        found = found.join(groups, "class", "left").select(
            "doc_id", F.coalesce("joint", "class").alias("class"))
    return own.select("doc_id").join(found.select("doc_id", "class"), "doc_id", "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"))


def classes_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents of a folder."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of their class, with all their columns.

    Rows without a doc_id stay.
    """
    copies = duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")

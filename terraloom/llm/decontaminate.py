"""Benchmark questions found in documents, even with other numbers, names or units.

Texts are rewritten as templates: numbers, names and units of measure become typed placeholders.
Windows of template words are hashed and looked up among those of the benchmark. Where a window
has placeholders, the values behind them must be consistent: one value of the question stands for
one value of the document throughout. A document leaks an item that has most of its windows in it.

A capital at the start of a sentence may begin a name or not, so texts are read both ways. Items with
too few plain words for a window are looked up by their exact words and values.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.textarrays import code_points, filter_texts, map_texts, mix, span_hashes

WINDOW = 8
LEAST_WORDS = 5  # words in a window that are not placeholders; windows grow until they have them
LEAST_SHARE = 0.5
# Benchmark rows are sent to the tasks in blocks of about this size.
BLOCK_BYTES = 16 << 20

UNITS = """mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hrs ms kb mb gb tb
millimetres centimetres metres kilometres meters kilometers inches feet yards miles grams
kilograms tonnes tons pounds ounces litres liters gallons seconds minutes hours days weeks months
years dollars cents euros percent degrees watts volts""".split()

_UPPER, _DIGIT, _WORD, _STOP, _ALONE = 1, 2, 4, 8, 16
# Scripts written without spaces, where each character counts as a word: Thai and Lao, Burmese, Khmer,
# kana and Chinese characters.
_UNSPACED = ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000),
             (0xF900, 0xFB00))
_NUMBER, _NAME, _UNIT = 1, 2, 3


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each character of the basic plane is, and its lower case."""
    kind, lower = np.zeros(0x10001, np.uint8), np.arange(0x10001, dtype=np.uint32)
    for code in range(0x10000):
        char = chr(code)
        kind[code] = (_UPPER * char.isupper() | _DIGIT * char.isdigit() | _WORD * char.isalnum()
                      | _STOP * (char in ".!?:;\n"))
        if char.isupper() and len(char.lower()) == 1:
            lower[code] = ord(char.lower())
    for begin, end in _UNSPACED:
        kind[begin:end] |= _ALONE
    return kind, lower


@functools.cache
def _unit_hashes() -> np.ndarray:
    codes, bounds = code_points(UNITS)
    return span_hashes(codes, bounds[:-1], bounds[1:] - 1)


@dataclass
class Templates:
    """Template words of texts: their hash, kind of placeholder (0: none) and actual value.

    `words` are the values of all words, with those that are folded into one name.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray

    def windows(self) -> tuple[np.ndarray, ...]:
        """Places, texts, sizes and hashes of windows with enough plain words inside one text."""
        n = len(self.hashes)
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        plain = np.flatnonzero(self.kinds == 0)
        last = np.searchsorted(plain, np.arange(n)) + LEAST_WORDS - 1
        ends = np.maximum(np.append(plain, np.full(LEAST_WORDS, n))[last] + 1, np.arange(n) + WINDOW)
        at = np.flatnonzero(ends <= self.bounds[1:][text])
        return at, text[at], ends[at] - at, span_hashes(self.hashes, at, ends[at])


def _runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Places, texts, sizes and hashes of all runs of `size` words inside one text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(np.arange(len(hashes)) + size <= bounds[1:][text])
    return at, text[at], np.full(len(at), size), span_hashes(hashes, at, at + size)


def templates(texts: list[str], open_names: bool = False) -> Templates:
    """Rewrite texts: lower-case words without punctuation, with typed placeholders.

    A word with a digit is a number; a listed unit after a number is a unit; a capitalised word
    inside a sentence is a name, and with `open_names` also one that starts a sentence. Names in a
    row inside a sentence count as one.
    """
    codes, text_starts = code_points(texts)
    kind_of, lower = _tables()
    short = np.minimum(codes, 0x10000)
    kinds, codes = kind_of[short], np.where(codes < 0x10000, lower[short], codes)
    digit = (kinds & _DIGIT) > 0
    word = (kinds & _WORD) > 0
    point = (codes == 46) | (codes == 44)
    word[1:-1] |= point[1:-1] & digit[:-2] & digit[2:]
    # every text ends with a line feed, so no word touches the end
    alone = (kinds & _ALONE) > 0
    cut = np.append(True, ~word[:-1] | ~word[1:] | alone[:-1] | alone[1:])
    starts, ends = np.flatnonzero(word & cut), np.flatnonzero(word[:-1] & cut[1:]) + 1
    values = span_hashes(codes, starts, ends)
    digits = np.append(0, np.cumsum(digit))
    kind = np.zeros(len(starts), np.int8)
    # a sentence starts after a stop sign, with or without a space between
    stops = (kinds & _STOP) > 0
    opening = (starts == 0) | stops[starts - 1] | stops[np.maximum(starts - 2, 0)]
    kind[((kinds[starts] & _UPPER) > 0) & (~opening | open_names)] = _NAME
    kind[digits[ends] > digits[starts]] = _NUMBER
    after_number = np.append(False, kind[:-1] == _NUMBER)[:len(kind)]
    kind[after_number & np.isin(values, _unit_hashes())] = _UNIT
    bounds = np.searchsorted(starts, text_starts)
    keep = np.ones(len(starts), bool)
    keep[1:] = (kind[1:] != _NAME) | (kind[:-1] != _NAME) | opening[1:]
    keep[bounds[:-1][bounds[:-1] < len(starts)]] = True
    kept_before = np.append(0, np.cumsum(keep))
    words, kind, values = values, kind[keep], values[keep]
    hashes = np.where(kind > 0, mix(kind.astype(np.uint64)), values)
    return Templates(hashes, kind, values, kept_before[bounds], words, bounds)


class Lookup:
    """Hashes of windows of benchmark items, with the place, item and size of each."""

    def __init__(self, at: np.ndarray, item: np.ndarray, size: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.places, self.items = hashes[order], at[order], item[order]
        # a small table rules out nearly all windows of other texts at once
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes & np.uint64((1 << 22) - 1)] = True

    def hits(self, at: np.ndarray, text: np.ndarray, size: np.ndarray,
             hashes: np.ndarray) -> pd.DataFrame:
        """Pairs of equal windows of the given texts and the items."""
        some = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 22) - 1)])
        low = np.searchsorted(self.hashes, hashes[some])
        count = np.searchsorted(self.hashes, hashes[some], "right") - low
        hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        some = np.repeat(some, count)
        return pd.DataFrame({"at": at[some], "text": text[some], "size": size[some],
                             "place": self.places[hit], "item": self.items[hit]})


class Reading:
    """Template windows of benchmark items, with sentence openers read in one way."""

    def __init__(self, texts: list[str], open_names: bool):
        self.open_names, self.words = open_names, templates(texts, open_names)
        own = self.words.windows()
        self.windows = np.bincount(own[1], minlength=len(texts))
        self.lookup = Lookup(*own)
        # items shorter than a window, but with enough plain words, are one window each
        lengths = np.diff(self.words.bounds)
        plain = np.append(0, np.cumsum(self.words.kinds == 0))
        whole = (self.windows == 0) & (np.diff(plain[self.words.bounds]) >= LEAST_WORDS)
        self.windows[whole] = 1
        self.short = {}
        for size in np.unique(lengths[whole]).tolist():
            own = _runs(self.words.hashes, self.words.bounds, size)
            fits = whole[own[1]] & (lengths[own[1]] == size)
            self.short[size] = Lookup(*(column[fits] for column in own))

    def shares(self, docs: Templates) -> pd.DataFrame:
        """Pairs of text and item, with the share of the item's windows that the text holds."""
        found = [self.lookup.hits(*docs.windows())]
        found += [lookup.hits(*_runs(docs.hashes, docs.bounds, size))
                  for size, lookup in self.short.items()]
        hits = self._consistent(pd.concat(found, ignore_index=True), docs)
        pairs = hits.groupby(["text", "item"])["place"].nunique().reset_index(name="n")
        pairs["share"] = pairs["n"] / self.windows[pairs["item"].to_numpy(np.int64)]
        return pairs[["text", "item", "share"]]

    def _consistent(self, hits: pd.DataFrame, docs: Templates) -> pd.DataFrame:
        """Drop windows whose slots contradict what the question's values mostly stand for."""
        sizes = hits["size"].to_numpy(np.int64)
        row = np.repeat(np.arange(len(hits)), sizes)
        step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place, at = hits["place"].to_numpy()[row] + step, hits["at"].to_numpy()[row] + step
        slot = self.words.kinds[place] > 0
        slots = hits.iloc[row[slot]].assign(asked=self.words.values[place[slot]],
                                            given=docs.values[at[slot]])
        if slots.empty:
            return hits
        key = ["text", "item", "asked"]
        votes = slots.groupby([*key, "given"]).size().reset_index(name="votes")
        votes = votes.sort_values([*key, "votes", "given"]).drop_duplicates(key, keep="last")
        chosen = slots.reset_index().merge(votes, on=key, suffixes=("", "_most"))
        wrong = chosen.loc[chosen["given"] != chosen["given_most"], "index"]
        return hits.drop(index=wrong.unique())


class Benchmark:
    """One block of benchmark items, ready for lookups."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.item_ids = np.array(item_ids, np.int64)
        self.readings = [Reading(texts, open_names) for open_names in (False, True)]
        words = self.readings[0].words
        lengths = np.diff(words.word_bounds)
        few = (self.readings[0].windows == 0) & (lengths > 0)
        self.exact = {}
        for size in np.unique(lengths[few]).tolist():
            own = _runs(words.words, words.word_bounds, size)
            fits = few[own[1]] & (lengths[own[1]] == size)
            self.exact[size] = Lookup(*(column[fits] for column in own))

    def leaks(self, texts: list[str], least_share: float) -> pd.DataFrame:
        """Pairs of text and item, with the larger share of the item's windows of both readings."""
        found = []
        for reading in self.readings:
            docs = templates(texts, reading.open_names)
            found.append(reading.shares(docs))
        for size, lookup in self.exact.items():
            hits = lookup.hits(*_runs(docs.words, docs.word_bounds, size))
            found.append(hits[["text", "item"]].assign(share=1.0))
        pairs = pd.concat(found).groupby(["text", "item"])["share"].max().reset_index()
        return pairs[pairs["share"] >= least_share]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The rows of `benchmark` (item_id, text) as blocks of bounded size, sent to the tasks."""
    rows = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        ids = part["item_id"].astype("Int64").fillna(-1).astype("int64").tolist()
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark(ids, part["text"].tolist()))


def find_leaks(docs: DataFrame, benchmark: DataFrame,
               least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of `docs` (doc_id, text) and `benchmark` (item_id, text) rows where the item leaks.

    Returns doc_id, item_id (NULL: -1) and the share of the item's windows found. Texts that are
    NULL or without words never match; equal rows each give their own pair. Other columns are
    ignored.
    """

    def search(block: Broadcast, rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        leaks = block.value.leaks(texts, least_share)
        return pa.RecordBatch.from_arrays([
            rows.column("doc_id").cast(pa.int64()).take(pa.array(leaks["text"].to_numpy(np.int64))),
            pa.array(block.value.item_ids[leaks["item"].to_numpy(np.int64)]),
            pa.array(leaks["share"].to_numpy(float))], ["doc_id", "item_id", "share"])

    found = [map_texts(docs.select("doc_id", "text"), functools.partial(search, block),
                       "doc_id long, item_id long, share double")
             for block in benchmark_blocks(benchmark)]
    return functools.reduce(DataFrame.union, found)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """All leaks of the benchmark into the documents of a folder."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))


def keep_unleaked(docs: DataFrame, benchmark: DataFrame,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns."""

    def clean(block: Broadcast, texts: list[str]) -> np.ndarray:
        mask = np.ones(len(texts), bool)
        mask[block.value.leaks(texts, least_share)["text"].to_numpy(np.int64)] = False
        return mask

    for block in benchmark_blocks(benchmark):
        docs = filter_texts(docs, functools.partial(clean, block))
    return docs

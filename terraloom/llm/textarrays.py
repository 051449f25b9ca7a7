"""Whole batches of texts as NumPy arrays: code points, words and their 64-bit hashes.

Spark hands a task its rows in Arrow batches. The operators here join the texts of a batch, in
slices of bounded size, into one array of code points, so that splitting, hashing and counting
cost a few array operations a batch instead of Python calls for every word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Characters of text worked on at a time; one longer text makes a slice of its own.
SLICE_CHARS = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that nearby inputs give unrelated outputs."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * _MIX
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def code_points(texts: list[str], end: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts, each text followed by `end`, and where each text starts."""
    codes = np.frombuffer((end.join(texts) + end).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + len(end) for t in texts], out=starts[1:])
    return codes, starts


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of anything but a space and the characters 9 to 13."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


# Powers of the hash base and of its inverse modulo 2 ** 64, as far as needed until now.
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < size:
        powers = np.full(1 << (size - 1).bit_length(), base, np.uint64)
        powers[0] = 1
        with np.errstate(over="ignore"):
            _POWERS[base] = np.cumprod(powers, out=powers)
    return _POWERS[base]


class SpanHasher:
    """Gives 64-bit hashes of spans of one array of code points, however many overlap."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.inverse = _powers(pow(int(_BASE), -1, 1 << 64), n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum(mix(codes + np.uint32(1)) * _powers(int(_BASE), n + 1)[:n], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            # the inverse power brings every span to the start of the base's powers
            spans = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
            return mix(spans + (ends - starts).astype(np.uint64))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of code points; equal spans have equal hashes anywhere."""
    return SpanHasher(codes)(starts, ends) if len(starts) else np.zeros(0, np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` neighbours; one is returned for every start that fits."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        out = np.zeros(len(hashes) - size + 1, np.uint64)
        for k in range(size):
            out = mix(out * _BASE + hashes[k:k + len(out)])
        return out


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of `values` with the given starts and sizes, end to end."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about `chars` characters."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the words before each text, slice by slice."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for begin, end in slices(texts):
        codes, text_starts = code_points(texts[begin:end])
        starts, ends = word_spans(codes)
        hashes.append(span_hashes(codes, starts, ends))
        counts.append(np.diff(np.searchsorted(starts, text_starts)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch, list[str]], pa.RecordBatch],
              schema: str, column: str = "text", chars: int = SLICE_CHARS) -> DataFrame:
    """Apply `work` to slices of rows and their texts (NULL: empty), batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(column).to_pylist()]
            for begin, end in slices(texts, chars):
                yield work(batch.slice(begin, end - begin), texts[begin:end])

    return df.mapInArrow(run, schema)


def filter_texts(df: DataFrame, keep: Callable[[list[str]], np.ndarray], column: str = "text",
                 chars: int = SLICE_CHARS) -> DataFrame:
    """Rows whose text `keep` marks as true, with all their columns and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(column).to_pylist()]
            for begin, end in slices(texts, chars):
                yield batch.slice(begin, end - begin).filter(pa.array(keep(texts[begin:end])))

    return df.mapInArrow(run, df.schema)

"""Lines of whole texts described by numbers, for the models that label lines."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd

from terraloom.llm.textarrays import (code_points, mix, slices, span_hashes, window_hashes,
                                      word_spans)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_UPPER, _LETTER, _DIGIT, _SYMBOL, _MARK = 1, 2, 4, 8, 16


@functools.cache
def _flags() -> np.ndarray:
    """What each character of the basic plane is; characters beyond it count as nothing."""
    table = np.zeros(0x10001, np.uint8)
    for code in range(0x10000):
        char = chr(code)
        table[code] = (_UPPER * char.isupper() | _LETTER * char.isalpha() | _DIGIT * char.isdigit()
                       | _SYMBOL * (char in SYMBOLS) | _MARK * (char in "!?"))
    return table


@dataclass
class Lines:
    """Counts for each text, and a row of features for each of its lines."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    line_bounds: np.ndarray  # lines before each text
    line_words: np.ndarray
    features: np.ndarray


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether an equal one exists."""
    which, _ = pd.factorize(keys)
    return np.bincount(which)[which] > 1 if len(which) else np.zeros(0, bool)


def describe(texts: list[str]) -> Lines:
    """Measure each text and each of its lines; lines end at line feeds only."""
    codes, bounds = code_points(texts)
    n = len(texts)
    line_ends = np.flatnonzero(codes == 10)
    line_starts = np.append(0, line_ends[:-1] + 1)
    line_bounds = np.searchsorted(line_starts, bounds)
    line_bounds[-1] = len(line_ends)
    line_text = np.repeat(np.arange(n), np.diff(line_bounds))

    starts, ends = word_spans(codes)
    hashes = span_hashes(codes, starts, ends)
    word_line = np.searchsorted(line_ends, starts)
    word_text = line_text[word_line]
    seed = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    # words inside windows that the same text holds twice or more
    windows = window_hashes(hashes, REPEAT_WINDOW)
    inside = word_text[:len(windows)] == word_text[REPEAT_WINDOW - 1:][:len(windows)]
    first = np.flatnonzero(inside)
    first = first[_repeated(windows[first] ^ seed[word_text[first]])]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.subtract.at(cover, first + REPEAT_WINDOW, 1)
    repeat = np.cumsum(cover)[:-1] > 0
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (word_text[1:] == word_text[:-1])

    def per_line(of_words: np.ndarray) -> np.ndarray:
        return np.bincount(word_line, of_words, len(line_ends))

    words, chars = per_line(np.ones(len(starts))), per_line(ends - starts)
    flags = _flags()[np.minimum(codes, 0x10000)]

    def count(flag: int) -> np.ndarray:
        sums = np.zeros(len(codes) + 1, np.int64)
        np.cumsum((flags & flag) != 0, out=sums[1:])
        return sums[line_ends] - sums[line_starts]

    symbols, letters = count(_SYMBOL), count(_LETTER)
    with_words = np.flatnonzero(words)
    line_keys = span_hashes(codes, line_starts[with_words], line_ends[with_words])
    copies = pd.Series(line_keys ^ seed[line_text[with_words]]).duplicated().to_numpy()
    dup = np.zeros(len(line_ends), bool)
    dup[with_words[copies]] = True

    some, any_letters, any_words = np.maximum(chars, 1), np.maximum(letters, 1), np.maximum(words, 1)
    repeated = per_line(repeat)
    own = np.stack([
        np.minimum(1, 10 * symbols / some), count(_UPPER) / any_letters, count(_DIGIT) / some,
        np.minimum(1, 10 * count(_MARK) / some), per_line(again) / any_words,
        repeated / any_words, dup, np.log1p(words) / 5, np.minimum(2, chars / any_words / 10),
        words < 4, words == 0,
    ], axis=1).astype(np.float32)
    # a line also sees the line before and after it, which are zeros at a text's ends
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[line_bounds[:-1]] = 0
    after[line_bounds[1:] - 1] = 0
    features = np.concatenate([np.ones((len(own), 1), np.float32), own, before, after], axis=1)

    def per_text(of_lines: np.ndarray) -> np.ndarray:
        return np.bincount(line_text, of_lines, n).astype(np.int64)

    return Lines(per_text(words), per_text(chars), per_text(symbols), per_text(dup),
                 per_text(repeated), line_bounds, words, features)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the lines of many texts, and the lines before each text, slice by slice."""
    parts = [describe(texts[begin:end]) for begin, end in slices(texts)] or [describe([""])]
    counts = np.concatenate([np.diff(p.line_bounds) for p in parts])
    return np.concatenate([p.features for p in parts]), np.append(0, np.cumsum(counts))

"""Token ids of whole texts, encoding each distinct piece of text once per batch.

A byte-level BPE splits a text into pre-tokens by a fixed pattern and merges bytes only inside
them, so equal pre-tokens always give equal ids. Natural text repeats its words: splitting a
batch with array operations and handing only its distinct pre-tokens to the tokenizers library
gives the same ids as encoding every text, at a fraction of the time. Texts that hold one of the
vocabulary's added tokens, such as an end-of-text mark, go to the library whole.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np

from terraloom.llm.textarrays import gather, span_hashes

TOKENIZER_FILE = "byte_bpe_50k.json"
# Pre-tokens whose ids a worker remembers between batches; the memory is emptied when full.
REMEMBERED = 2_000_000

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def encoder(path: str, plain: bool = False) -> "Encoder":
    """One encoder for each vocabulary and worker process."""
    return Encoder(path, plain)


class PieceIds:
    """Ids of pieces of text, each of which `encode_pieces` encodes only once as long as it is known.

    Known pieces are found by their sorted hashes, which tell where their ids lie among all ids.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_pieces = encode_pieces
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.offsets, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, text: str, codes: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces of `text` end to end, and the number of ids before each piece."""
        import pandas as pd

        which, hashes = pd.factorize(span_hashes(codes, starts, ends))
        sample = np.empty(len(hashes), np.int64)
        sample[which[::-1]] = np.arange(len(which))[::-1]
        place = self._places(text, starts[sample], ends[sample], hashes)[which]
        sizes = self.lengths[place]
        return gather(self.ids, self.offsets[place], sizes), np.append(0, np.cumsum(sizes))

    def _places(self, text: str, starts: np.ndarray, ends: np.ndarray,
                hashes: np.ndarray) -> np.ndarray:
        """Places of pieces among the known ones, after the missing ones are encoded."""
        place = np.searchsorted(self.hashes, hashes)
        missing = np.flatnonzero(np.append(self.hashes, np.uint64(0))[place] != hashes)
        if not len(missing):
            return place
        if len(missing) + len(self.hashes) > REMEMBERED:
            self._forget()
            missing = np.arange(len(hashes))
        ids, lengths = self.encode_pieces(
            [text[a:b] for a, b in zip(starts[missing].tolist(), ends[missing].tolist())])
        offsets = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.append(self.ids, ids)
        known = np.append(self.hashes, hashes[missing])
        order = np.argsort(known)
        self.hashes = known[order]
        self.offsets = np.append(self.offsets, offsets)[order]
        self.lengths = np.append(self.lengths, lengths)[order]
        return np.searchsorted(self.hashes, hashes)


class Encoder:
    """Encodes batches of texts with a byte-level BPE vocabulary of the tokenizers library.

    With `plain`, the strings of the vocabulary's added tokens are text like any other.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.added = [] if plain else [
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = self._kinds()
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.pieces = PieceIds(self._encode_pieces)

    def _kinds(self) -> np.ndarray:
        """How the library's own splitter treats each character of the basic plane.

        A letter joins a letter before it, a number a number, other signs a sign; what joins
        none of them is white space.
        """
        chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
        kinds = np.full(0x10000, _SPACE, np.uint8)
        codes = np.array([ord(c) for c in chars])
        for kind, sign in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            text = "\n".join(sign + c for c in chars)
            begins = np.zeros(len(text) + 1, bool)
            begins[[a for _, (a, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]] = True
            kinds[codes[~begins[1:3 * len(chars):3]]] = kind
        return kinds

    def _starts(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pre-tokens start in texts that lie end to end."""
        n = len(codes)
        kind = self.kinds[codes]
        first = np.zeros(n + 1, bool)
        first[bounds] = True
        space = kind == _SPACE
        before = np.empty(n, np.uint8)
        before[0], before[1:] = _SPACE, kind[:-1]
        start = first[:n] | (kind != before)
        # the last space of a run goes with what follows; other white space there stands alone
        last = space & ~first[1:] & np.append(~space[1:], False)
        start |= last
        blank = np.zeros(n, bool)
        blank[1:] = last[:-1] & (codes[:-1] == 32)
        start &= first[:n] | ~blank
        quotes = np.flatnonzero((codes == 39) & start)
        if len(quotes):
            follow = np.zeros((3, len(quotes)), np.uint32)
            inside = np.ones(len(quotes), bool)
            for k in (1, 2):
                at = np.minimum(quotes + k, n - 1)
                inside &= (quotes + k < n) & ~first[quotes + k - (quotes + k > n)]
                follow[k] = np.where(inside, codes[at], 0)
            one, two = follow[1], follow[2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(quotes), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (one == ord(a)) & (two == ord(b))
            for ends, length in ((quotes[short], 2), (quotes[long], 3)):
                start[ends + 1] = False
                ends = ends[ends + length < n] + length
                start[ends] = True
        return np.flatnonzero(start)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (uint32), and the number of ids before each text."""
        counts = np.zeros(len(texts) + 1, np.int64)
        joined = "".join(texts)
        if not joined:
            return np.zeros(0, np.uint32), counts
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0] + [len(t) for t in texts])
        special = set((np.searchsorted(bounds, np.flatnonzero(codes >= 0x10000), side="right")
                       - 1).tolist())
        for token in self.added:
            if token in joined:
                special.update(i for i, text in enumerate(texts) if token in text)
        if special:
            return self._encode_special(texts, special)
        starts = self._starts(codes, bounds)
        ends = np.append(starts[1:], len(codes))
        ids, before = self.pieces.encode(joined, codes, starts, ends)
        return ids, before[np.searchsorted(starts, bounds)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens end to end, and the number of ids of each.

        The library takes them as lines of one text, which costs it far less than a text for each.
        Nothing but a line end has a line end's id. White space would join the lines, so it goes alone.
        """
        blank = np.fromiter((p[-1].isspace() for p in pieces), bool, len(pieces))
        lines = [p for p, alone in zip(pieces, blank) if not alone]
        coded = self.tokenizer.encode_batch_fast(
            ["\n".join(lines[k:k + 5000]) + "\n" for k in range(0, len(lines), 5000)]
            + [p for p, alone in zip(pieces, blank) if alone], add_special_tokens=False)
        n = len(coded) - int(blank.sum())
        ids = np.concatenate([np.zeros(0, np.uint32)] + [np.array(c.ids, np.uint32)
                                                         for c in coded[:n]])
        ends = np.flatnonzero(ids == self.line_end[0])
        spaces = [np.array(c.ids, np.uint32) for c in coded[n:]]
        lengths = np.empty(len(pieces), np.int64)
        lengths[~blank] = np.diff(ends, prepend=-1) - 1
        lengths[blank] = [len(c) for c in spaces]
        parts = np.concatenate([np.delete(ids, ends), *spaces])
        # from lines first and spaces last back to the order of the pieces
        order = np.append(np.flatnonzero(~blank), np.flatnonzero(blank))
        before = np.empty(len(pieces), np.int64)
        before[order] = np.cumsum(lengths[order]) - lengths[order]
        return gather(parts, before, lengths), lengths

    def _encode_special(self, texts: list[str], special: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Texts with added tokens or characters beyond the basic plane go to the library whole."""
        ids, bounds = self.encode([t if i not in special else "" for i, t in enumerate(texts)])
        parts = np.split(ids, bounds[1:-1])
        for i in special:
            coded = self.tokenizer.encode(texts[i], add_special_tokens=False)
            parts[i] = np.array(coded.ids, np.uint32)
        return np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts])

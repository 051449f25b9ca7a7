"""Token counts of whole texts under a unigram model, sharing work between similar words.

A unigram tokenizer takes the likeliest way to cut a word into pieces of its vocabulary. That
best cut of a word's first letters is the same in all words that begin with them. So the distinct
words of a batch form a trie, the forward scores are computed once for each of its nodes, all nodes
of one depth at a time, and a node where a word ends stores the word's token count.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from terraloom.llm.textarrays import SpanHasher, code_points, map_texts, span_hashes, word_spans
from terraloom.llm.tokens import tokenizer_path

PIECES_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
_FILTER = np.uint64((1 << 20) - 1)


class UnigramPieces:
    """The pieces of a vocabulary file and their log-probabilities.

    The file ranks its pieces but gives no probabilities; by Zipf's law a piece has one in
    proportion to 1 / rank. A character without a piece costs one byte token for each of its bytes.
    """

    def __init__(self, pieces: list[str], byte_score: float):
        scores = -np.log(np.arange(1, len(pieces) + 1)) - np.log(np.log(len(pieces) + 1) + 0.5772)
        self.scores = dict(zip(reversed(pieces), reversed(scores.tolist())))
        self.byte_score = byte_score
        self.lengths = sorted({len(p) for p in pieces})
        codes, bounds = code_points(list(self.scores))
        hashes = span_hashes(codes, bounds[:-1], bounds[1:] - 1)
        order = np.argsort(hashes)
        self.hashes, self.sorted_scores = hashes[order], np.array(list(self.scores.values()))[order]
        self.maybe = np.zeros(len(range(int(_FILTER) + 1)), bool)
        self.maybe[hashes & _FILTER] = True

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Log-probability of each hashed piece, minus infinity for others."""
        out = np.full(len(hashes), -np.inf)
        some = np.flatnonzero(self.maybe[hashes & _FILTER])
        at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        found = self.hashes[at] == hashes[some]
        out[some[found]] = self.sorted_scores[at[found]]
        return out

    def count(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens in the best cut of each word; words are spans of code points."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        spans = SpanHasher(codes)
        size = np.where(codes < 0x80, 1, np.where(codes < 0x800, 2, np.where(codes < 0x10000, 3, 4)))
        keep = self.lengths[-1] + 1  # depths that a later node can look back to
        score, tokens = np.zeros((keep, len(starts))), np.zeros((keep, len(starts)), np.int64)
        out = np.zeros(len(starts), np.int64)
        for depth in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
            alive = int(np.searchsorted(-lengths, -depth, "right"))
            node, _ = pd.factorize(spans(starts[:alive], starts[:alive] + depth))
            word = np.empty(node.max() + 1, np.int64)  # one word through each node
            word[node[::-1]] = np.arange(alive)[::-1]
            end = starts[word] + depth
            char = size[end - 1]
            best = score[(depth - 1) % keep, word] + self.byte_score * char
            count = tokens[(depth - 1) % keep, word] + char
            for length in self.lengths:
                if length > depth:
                    break
                piece = self.lookup(spans(end - length, end))
                total = score[(depth - length) % keep, word] + piece
                better = total > best
                best = np.where(better, total, best)
                count = np.where(better, tokens[(depth - length) % keep, word] + 1, count)
            score[depth % keep, :alive], tokens[depth % keep, :alive] = best[node], count[node]
            ended = np.searchsorted(-lengths, -depth)
            out[ended:alive] = tokens[depth % keep, ended:alive]
        counts = np.empty_like(out)
        counts[order] = out
        return counts


@functools.cache
def load_pieces(path: str) -> UnigramPieces:
    """Pieces of a sentencepiece file that can occur inside a word, by rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return UnigramPieces(pieces, byte_score=-2 * float(np.log(len(pieces))))


def count_tokens(docs: DataFrame, pieces: str | None = None) -> DataFrame:
    """Number of words and tokens of each row of `docs` (doc_id, text).

    Words are runs of anything but spaces and the characters 9 to 13; each begins with the
    vocabulary's word-start mark. NULL and empty texts have none. Rows are counted one by one, so
    repeated or missing ids are allowed; other columns are ignored.
    """
    pieces = pieces or tokenizer_path(name=PIECES_FILE)

    def count(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        codes, text_starts = code_points(texts)
        starts, ends = word_spans(codes)
        words = np.diff(np.searchsorted(starts, text_starts))
        tokens = np.zeros(len(texts), np.int64)
        if len(starts):
            # every word has white space before it but the first one: use its place for the mark
            codes = np.append(np.uint32(10), codes)
            which, _ = pd.factorize(span_hashes(codes, starts + 1, ends + 1))
            first = np.empty(which.max() + 1, np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            codes[starts] = ord(WORD_START)
            counts = load_pieces(pieces).count(codes, starts[first], ends[first] + 1)
            tokens = np.bincount(np.repeat(np.arange(len(texts)), words), counts[which],
                                 len(texts)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), pa.array(words), pa.array(tokens)],
            ["doc_id", "n_words", "n_tokens"])

    return map_texts(docs.select("doc_id", "text"), count, "doc_id long, n_words long, n_tokens long")


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word and token counts of all documents of a folder."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))

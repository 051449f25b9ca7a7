"""Alignment of two tokenizers over the same texts.

Both vocabularies cut a text into tokens of whole bytes. Wherever a token of each ends at the same
byte, the tokens up to there form a group, and the two that end there are linked. How often each pair of ids
is linked in the whole corpus tells which token of one vocabulary stands for which of the other.

Ids, ends and groups are worked out text by text in Arrow batches. Counting pairs and looking the counts
up again are Spark aggregations and joins.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.storage import keep, shared_folder
from terraloom.llm.textarrays import gather, slices
from terraloom.llm.tokens import PieceIds, encoder, tokenizer_path

PIECES_FILE = "piece_bpe_32k.model"
# Not more than this many pairs can each hold more than one in so many links, so the table of frequent
# pairs is small whatever the corpus, and all tasks get it.
FREQUENT = 100_000

SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
          "pairs array<long>, times array<int>")


class Entries:
    """Byte strings by number, which joins any of them with a few array operations."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.array([len(e) for e in entries])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(entries), np.uint8)

    def join(self, which: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts[which], self.sizes[which])


def piece_bytes(model) -> Entries:
    """Bytes of each piece of a sentencepiece vocabulary, whose sign for a space is U+2581."""
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return Entries([bytes([int(text[1:-1], 16)]) if byte else text.replace("\u2581", " ").encode()
                    for text, byte in pieces])


def token_bytes(tokenizer) -> Entries:
    """Bytes of each entry of a byte-level vocabulary, which writes a byte as a character.

    Printable characters of Latin-1 stand for themselves, the other bytes for those from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    entries = [b""] * (max(vocabulary.values()) + 1)
    for text, i in vocabulary.items():
        entries[i] = bytes(byte[c] for c in text) if all(c in byte for c in text) else b""
    return Entries(entries)


class PieceEncoder:
    """Encodes batches of texts with a sentencepiece vocabulary, each distinct word only once.

    No piece of the vocabulary goes on after a word's end, so that words can be encoded alone.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.words = PieceIds(self._encode_words)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any("\u2581" in name.lstrip("\u2581") for name in names):
            raise ValueError(f"{path} has pieces of several words")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library puts the first space back, but not before an empty text.
        found = self.model.encode([w[1:] for w in words], num_threads=1)
        if " " in words:
            found[words.index(" ")] = [self.model.piece_to_id("\u2581")]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def encode(self, spaced: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts with a space before them, end to end, and the number of ids before each."""
        text = "".join(spaced)
        bounds = np.cumsum([0] + [len(t) for t in spaced])
        if not text:
            return np.zeros(0, np.uint32), bounds
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts = codes == 32
        starts[1:] &= codes[:-1] != 32
        starts[bounds[:-1][bounds[:-1] < len(codes)]] = True
        starts = np.flatnonzero(starts)
        ids, before = self.words.encode(text, codes, starts, np.append(starts[1:], len(codes)))
        return ids, before[np.searchsorted(starts, bounds)]


@functools.cache
def vocabularies(byte_path: str, piece_path: str):
    """The second encoder, the bytes of both vocabularies and their ids as decimals with a comma."""
    second = PieceEncoder(piece_path)
    tokens, pieces = token_bytes(encoder(byte_path, plain=True).tokenizer), piece_bytes(second.model)
    names = Entries([b"%d," % i for i in range(max(len(tokens.sizes), len(pieces.sizes)))])
    return second, tokens, pieces, names


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each place where tokens of both end."""
    place_a = dict(zip(ends_a, range(1, len(ends_a) + 1)))
    place_b = dict(zip(ends_b, range(1, len(ends_b) + 1)))
    common = sorted(place_a.keys() & place_b.keys())
    return (np.array([place_a[e] for e in common], np.int64),
            np.array([place_b[e] for e in common], np.int64))


def groups_text(a: np.ndarray, cuts_a: np.ndarray, b: np.ndarray, cuts_b: np.ndarray,
                names: Entries) -> bytes:
    """The groups between the cuts: ids with commas, a bar between the sides, semicolons between groups."""
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    at_a = np.arange(len(a)) + np.repeat(cuts_b - sizes_b, sizes_a)
    at_b = np.arange(len(b)) + np.repeat(cuts_a, sizes_b)
    both = np.empty(len(a) + len(b), np.int64)
    both[at_a], both[at_b] = a, b
    text, ends = names.join(both), np.cumsum(names.sizes[both]) - 1
    text[ends[at_a[cuts_a - 1]]], text[ends[at_b[cuts_b - 1]]] = ord("|"), ord(";")
    return text[:-1].tobytes()


def _aligned(texts: list[str], byte_path: str, piece_path: str) -> Iterator[tuple]:
    second, tokens, pieces, names = vocabularies(byte_path, piece_path)
    spaced = [" " + t if t else "" for t in texts]
    ids_a, bounds_a = encoder(byte_path, plain=True).encode(spaced)
    ids_b, bounds_b = second.encode(spaced)
    for i, text in enumerate(spaced):
        a, b = ids_a[bounds_a[i]:bounds_a[i + 1]], ids_b[bounds_b[i]:bounds_b[i + 1]].astype(np.int64)
        data = text.encode()
        if not text or tokens.join(a).tobytes() != data or pieces.join(b).tobytes() != data:
            yield 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32)
            continue
        cuts_a, cuts_b = common_ends(np.cumsum(tokens.sizes[a]).tolist(),
                                     np.cumsum(pieces.sizes[b]).tolist())
        digest = hashlib.sha256(groups_text(a, cuts_a, b, cuts_b, names)).hexdigest()
        # No token is empty, so exactly one of each side ends at a common end.
        pairs, times = np.unique((b[cuts_b - 1] << 32) | a[cuts_a - 1], return_counts=True)
        yield len(a), len(b), len(cuts_a), digest, pairs, times.astype(np.int32)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Token counts, groups and linked pairs of each row of `docs` (doc_id, text), with a row number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for begin, end in slices(texts):
                found = list(zip(*_aligned(texts[begin:end], byte_path, piece_path)))
                sizes = np.cumsum([0] + [len(p) for p in found[4]]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(side)))
                         for side in found[4:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + end - begin)),
                     batch.column("doc_id").slice(begin, end - begin).cast(pa.int64()),
                     *(pa.array(side, pa.int64()) for side in found[:3]), pa.array(found[3]),
                     *lists],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])
                row += end - begin

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def pair_counts(links: DataFrame) -> DataFrame:
    """Links of each pair of ids in the corpus, and whether no other pair with its second id has more."""
    counts = keep(links.groupBy("pair").agg(F.sum("times").alias("count")))
    best = counts.groupBy(F.expr("shiftright(pair, 32)").alias("b")).agg(
        F.max("count").alias("most"))
    # The second vocabulary bounds the rows of `best`.
    return counts.join(F.broadcast(best), F.expr("shiftright(pair, 32) = b")).selectExpr(
        "pair", "count", "int(count = most) AS best")


def aligned_tokens(docs: DataFrame, byte_path: str | None = None,
                   piece_path: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every whole text of `docs` (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is the most frequent one of
    its second id), count_sum (over the links, how often their pair is linked in the corpus) and
    groups_sha256. NULL and empty texts, and texts whose characters one of the vocabularies changes, have
    no tokens: zeros and an empty digest. Rows that share a doc_id are separate texts. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    path = shared_folder(spark)
    align_texts(docs, byte_path or tokenizer_path(),
                piece_path or tokenizer_path(name=PIECES_FILE)).write.parquet(path)
    texts = spark.read.schema(SCHEMA).parquet(path)
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = keep(pair_counts(links))
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") > total / FREQUENT
    known = links.join(F.broadcast(counts.where(often)), "pair", "left")
    seldom = known.where("count IS NULL").select("row", "pair", "times").join(
        counts.where(~often), "pair")
    sums = [part.selectExpr("row", "times * best AS n_best", "times * count AS count_sum")
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
            for part in (known.where("count IS NOT NULL"), seldom)]
    sums = sums[0].union(sums[1]).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.drop("pairs", "times").join(sums, "row", "left").selectExpr(
        "doc_id", "n_a", "n_b", "n_groups", "n_groups AS n_links", "coalesce(n_best, 0L) AS n_best",
        "coalesce(count_sum, 0L) AS count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of both vocabularies over all documents of a folder."""
    return aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"))

"""Packing of tokenised documents into training sequences of several lengths.

The context sizes form tiers, each half of the one above. A document first fills whole windows of
the longest tier; its tail is routed to the shortest tier that holds it. Tiers are packed from the
longest down: a window takes its longest tail, its gap is filled with the longest pieces of the
same and the shorter tiers that still fit, and a piece is cut only where none does. So every
sequence is full at its tier's size and none needs padding.

All of this happens on slices of a partition, so no document leaves the task that tokenised it.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from terraloom.llm.textarrays import slices
from terraloom.llm.tokens import encoder, tokenizer_path

WINDOW = 1024
END_ID = 0
SHORTEST_TIER = 128
# Tokens of one optimiser step: sequences are dealt to steps until a step holds so many.
STEP_TOKENS = 1 << 19

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, tier int, step_group long")


class Packer:
    """Packs one slice of documents. Pieces are (row, start, length)."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.waiting: dict[int, list[tuple[int, int]]] = {}
        self.lengths: list[int] = []
        self.sequences: list[tuple[int, list[tuple[int, int, int]]]] = []

    def add(self, row: int, tokens: int) -> None:
        """Fill whole windows with a document and let its tail wait for company."""
        whole = tokens - tokens % self.window
        for start in range(0, whole, self.window):
            self.sequences.append((self.window, [(row, start, self.window)]))
        if tokens > whole:
            self._wait(row, whole, tokens - whole)

    def _wait(self, row: int, start: int, length: int) -> None:
        if length not in self.waiting:
            bisect.insort(self.lengths, length)
        self.waiting.setdefault(length, []).append((row, start))

    def _take(self, at_most: int) -> tuple[int, int, int] | None:
        """The longest waiting piece of at most so many tokens."""
        k = bisect.bisect_right(self.lengths, at_most)
        if not k:
            return None
        length = self.lengths[k - 1]
        row, start = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
            del self.lengths[k - 1]
        return row, start, length

    def pack(self) -> None:
        """Close sequences until nothing waits."""
        while self.lengths:
            longest = self.lengths[-1]
            tier = max(SHORTEST_TIER, 1 << (longest - 1).bit_length())
            pieces, room = [self._take(longest)], tier - longest
            while room:
                piece = self._take(room)
                if piece is None:
                    if not self.lengths:
                        break
                    # nothing fits: cut the shortest waiting piece, its rest waits on
                    row, start, length = self._take(self.lengths[0])
                    piece = (row, start, room)
                    self._wait(row, start + room, length - room)
                pieces.append(piece)
                room -= piece[2]
            if room:
                self._split(pieces)
            else:
                self.sequences.append((tier, pieces))

    def _split(self, pieces: list[tuple[int, int, int]]) -> None:
        """Spread the last, open window over full sequences of falling powers of two."""
        left = sum(p[2] for p in pieces)
        queue = pieces[::-1]
        while left:
            tier = room = 1 << (left.bit_length() - 1)
            own = []
            while room:
                row, start, length = queue.pop()
                taken = min(length, room)
                own.append((row, start, taken))
                if taken < length:
                    queue.append((row, start + taken, length - taken))
                room -= taken
            self.sequences.append((tier, own))
            left -= tier


def pack_documents(docs: DataFrame, window: int = WINDOW, tokenizer: str | None = None,
                   end_id: int = END_ID) -> DataFrame:
    """Pack whole texts of `docs` (doc_id, text), each closed by `end_id`, into sequences.

    Returns one row per piece: its document, place in the document, place in the sequence,
    checksum, the sequence's tier, and a step group. Sequences of one tier follow each other and
    are dealt to step groups of about `STEP_TOKENS` tokens, so that steps cost the same.
    NULL and empty texts hold `end_id` alone; rows without or with repeated doc_id are packed like
    any other; further columns are ignored.
    """
    tokenizer = tokenizer or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ids of the spans: partition number above, running count below
        first = TaskContext.get().partitionId() << 32
        sequence, tokens = first, 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            doc_ids = batch.column("doc_id").to_pylist()
            for begin, end in slices(texts):
                ids, bounds = encoder(tokenizer).encode(texts[begin:end])
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = (bounds + np.arange(len(bounds))).tolist()
                packer = Packer(window)
                for row in range(end - begin):
                    packer.add(row, bounds[row + 1] - bounds[row])
                packer.pack()
                packer.sequences.sort(key=lambda s: -s[0])
                data, rows = memoryview(ids).cast("B"), []
                for tier, pieces in packer.sequences:
                    offset = 0
                    for row, start, length in pieces:
                        at = 4 * (bounds[row] + start)
                        rows.append((doc_ids[begin + row], start, length,
                                     zlib.crc32(data[at:at + 4 * length]),
                                     bounds[row + 1] - bounds[row], sequence, offset, tier,
                                     first + tokens // STEP_TOKENS))
                        offset += length
                    sequence += 1
                    tokens += tier
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int32() if k == 7 else pa.int64())
                         for k, c in enumerate(zip(*rows))],
                        [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))

"""N-gram scores, token ids, token counts and packing against plain per-document versions."""

import functools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from terraloom.llm import language_model, packing, token_counts, token_files
from terraloom.llm.storage import shared_folder
from terraloom.llm.tokens import encoder, tokenizer_path

random.seed(11)
WORDS = ["the", "river", "it's", "123", "Straße", "naïve", "x" * 40, "漢字", "end.", " ", "😀"]
TEXTS = ["", None, " ", "one", "the river the river the river runs", "a  b\n\n\tc 's 'll",
         " ".join(random.choice(WORDS) for _ in range(3000))]
TEXTS += [" ".join(random.choice(WORDS[:6]) for _ in range(random.randint(1, 60)))
          for _ in range(40)]
TEXTS += ["one <|endoftext|> two", "<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "again"), (None, "one", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@functools.cache
def library():
    return Tokenizer.from_file(tokenizer_path())


def token_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_gives_the_ids_of_the_library():
    signs = "ab Zé1²9 \n\t'srevlltdm!.\x85\x1c漢٣_|'' "
    texts = ["".join(random.choice(signs) for _ in range(random.randint(0, 50))) for _ in range(3000)]
    texts += ["<|endof", "text|>"]
    check_ids(texts)
    check_ids(texts[:50] + ["one <|endoftext|> two", "<|endoftext|>"])


def check_ids(texts):
    ids, bounds = encoder(tokenizer_path()).encode(texts)
    for text, begin, end in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[begin:end].tolist() == token_ids(text), repr(text)


def test_token_files_hold_all_ids_in_order(spark, docs, empty):
    path = shared_folder(spark)
    token_files.write_token_files(docs, path)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    given = sorted([(i, t) for i, t, _ in docs.collect()],
                   key=lambda r: (-1 if r[0] is None else r[0], r[1] or ""))
    assert [r.doc_id for r in rows] == [i for i, _ in given]
    start = 0
    for row, (_, text) in zip(rows, given):
        assert row.ids == token_ids(text) + [2]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens
    digests = token_files.token_digests(token_files.read_token_files(spark, path))
    assert {(r.start, r.ids_crc32) for r in digests.collect()} == {
        (r.start, checksum(r.ids)) for r in rows}
    path = shared_folder(spark)
    token_files.write_token_files(empty, path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_places_every_id_once(docs, empty):
    rows = packing.pack_documents(docs).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert {k[0] for k in pieces} == {None, *range(len(TEXTS))}
    for (doc_id, tokens), own in pieces.items():
        if doc_id is None or doc_id == 4:
            continue
        ids = token_ids(TEXTS[doc_id]) + [0]
        assert tokens == len(ids)
        place = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == place and r.ids_crc32 == checksum(ids[place:place + r.length])
            place += r.length
        assert place == tokens
    for own in sequences.values():
        place = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        assert place == own[0].tier <= 1024 and place & (place - 1) == 0
    assert packing.pack_documents(empty).count() == 0


def test_backoff_scores_match_plain_counts(docs, empty):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    counts = Counter()
    for _, text in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        counts.update(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    total = sum(c for gram, c in counts.items() if len(gram) == 1)

    def score(text):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        out = 0.0
        for k in range(len(words)):
            factor = 1.0
            for n in range(min(3, k + 1), 0, -1):
                gram = tuple(words[k - n + 1:k + 1])
                if n == 1 or counts[gram] >= 2:
                    out += math.log(factor * counts[gram] / (total if n == 1 else counts[gram[:-1]]))
                    break
                factor *= 0.4
        return out

    got = sorted((r.doc_id if r.doc_id is not None else -1, round(r.log_score, 6))
                 for r in language_model.score_documents(docs).collect())
    assert got == sorted((-1 if i is None else i, round(score(t), 6)) for i, t in rows)
    assert language_model.score_documents(empty).count() == 0


def test_token_counts_match_a_word_by_word_search(docs, empty):
    pieces = token_counts.load_pieces(tokenizer_path(name=token_counts.PIECES_FILE))

    def count(word):
        word, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            top = (best[end - 1][0] + pieces.byte_score * size, best[end - 1][1] + size)
            for length in pieces.lengths:
                score = pieces.scores.get(word[end - length:end]) if length <= end else None
                if score is not None and best[end - length][0] + score > top[0]:
                    top = (best[end - length][0] + score, best[end - length][1] + 1)
            best.append(top)
        return best[-1][1]

    for row in token_counts.count_tokens(docs).collect():
        if row.doc_id is not None:
            words = (TEXTS[row.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ")
            words = [w for w in words if w]
            assert (row.n_words, row.n_tokens) == (len(words), sum(map(count, words)))
    assert token_counts.count_tokens(empty).count() == 0

"""Collocations, reversed search and whole-document packing against direct computations on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from bisect import bisect_left, insort
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfolio.llm import best_fit, collocations, lexical_search, packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["New", "york", "new", "Été", "a\x00b", "the", "of", "x\x1fy", "日本", "s1", "-", "É"]
    sentence = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))
    rows = [(i, sentence(), rng.choice(["en", "fr", None]), "old") for i in range(300)]
    return rows + [(300, None, "en", None), (301, "", None, None), (302, " \n. ", "en", None), (303, "the " * 30_000, "en", None), (None, "new york", "en", None), rows[0], (9, rows[9][1], "en", None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, n string").repartition(5)


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations(docs, texts, longest):
    counts, total = {}, Counter()
    for _, text, lang, _ in texts:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(CAPITALS)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    want = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= 10 and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 2 * a >= own[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:50], 1)]
    assert sorted(map(tuple, collocations.find_collocations(docs, longest=longest, top=50).collect())) == sorted(want)


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    for _ in range(20):
        parts = [np.unique(np.concatenate([rng.integers(0, 10**6, 5000), rng.integers(0, 300, 900)]), return_counts=True) for _ in range(12)]
        total = Counter()
        for keys, counts in parts:
            total.update(dict(zip(keys.tolist(), counts.tolist())))
        kept = set(collocations.frequent_keys(parts, 10).tolist())
        assert {k for k, n in total.items() if n >= 10} <= kept and len(kept) < 2000


def test_a_task_sends_its_phrases_in_few_rows():
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(3000)) for _ in range(400)) for _ in range(50)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "fr"] * 25, "text": texts})
    every = SimpleNamespace(value=np.full(1 << 7, 255, dtype=np.uint8))
    lists = pa.Table.from_batches(list(collocations._count(iter([batch]), longest=2, passing=every, power=10, part_bits=3)))
    assert len(lists) <= 2 * (8 + 1)
    found = {}
    for lang, part in set(zip(lists["lang"].to_pylist(), lists["part"].to_pylist())):
        own = lists.filter(pc.and_(pc.equal(lists["lang"], lang), pc.equal(lists["part"], part)))
        found |= {(r["lang"], r["phrase"]): r["n"] for r in collocations._frequent(pa.concat_tables([own, own]), 4).to_pylist()}
    want = Counter()
    for k, text in enumerate(texts):
        words, lang = text.split(), ("en", "fr")[k % 2]
        want.update([(lang, w) for w in words] + [(lang, " ".join(pair)) for pair in zip(words, words[1:])] + [(lang, None)] * len(words))
    assert found == {key: 2 * n for key, n in want.items() if n >= 2}


def test_search_ranks_documents(spark, docs, texts):
    items = [(1, "New york, NEW york!"), (2, "été 日本 s1"), (3, None), (4, "absent"), (5, ""), (1, "New york, NEW york!")]
    terms = lambda text: Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(CAPITALS)))
    found = [terms(t[1]) for t in texts]
    documents, length = sum(map(bool, found)), sum(map(Counter.total, found))
    holding = Counter(term for f in found for term in f)
    want = []
    for item, text in dict(items).items():
        scores = []
        for (doc_id, *_), f in zip(texts, found):
            damping = 25 + 75 * f.total() * documents // length
            score = sum(
                n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * f[t] // (1000 * f[t] + 8 * damping)) for t, n in terms(text).items() if t in f
            )
            scores.append((-score, doc_id is None, doc_id)) if score else None
        want += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:10], 1)]
    got = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want


def test_search_in_blocks_of_items(spark, docs, monkeypatch):
    items = spark.createDataFrame([(k, word) for k, word in enumerate(["york", "of the", "s1", "日本", "été new"])], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.rank_documents(docs.where("doc_id is not null"), items).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 2)
    assert sorted(map(tuple, lexical_search.rank_documents(docs.where("doc_id is not null"), items).collect())) == whole


def test_patterns_hold_all_documents_in_few_sequences():
    rng = random.Random(5)
    for _ in range(300):
        capacity, n = rng.choice([10, 30, 100, 4096]), rng.choice([1, 3, 10, 50, 1000])
        least = rng.choice([1, capacity // 5 + 1, capacity // 3])
        lengths = [rng.randint(least, capacity) for _ in range(n)]
        patterns, held = best_fit.find_patterns(Counter(lengths), capacity), Counter()
        for sequences, members in patterns:
            assert sequences > 0 and sum(size * times for size, times in members) <= capacity
            for size, times in members:
                held[size] += sequences * times
        assert held == Counter(lengths)
        rooms = []
        for size in sorted(lengths, reverse=True):
            at = bisect_left(rooms, size)
            insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - size)
        assert -(-sum(lengths) // capacity) <= sum(sequences for sequences, _ in patterns) <= len(rooms)


def test_fixed_sets_keep_the_least_number_of_sequences():
    """Small cases whose least number of sequences is found by trying all ways."""

    def fewest(lengths, rooms, capacity):
        if not lengths:
            return len(rooms)
        size, rest = lengths[0], lengths[1:]
        ways = [fewest(rest, rooms[:k] + (room - size,) + rooms[k + 1 :], capacity) for k, room in enumerate(rooms) if room >= size]
        return min([*ways, fewest(rest, (*rooms, capacity - size), capacity)])

    rng = random.Random(9)
    for _ in range(200):
        lengths = sorted((rng.randint(2, 12) for _ in range(7)), reverse=True)
        left = Counter(lengths)
        fixed = sum(sequences for sequences, _ in best_fit.reduce_counts(left, 12))
        assert fixed + fewest(tuple(sorted(left.elements(), reverse=True)), (), 12) == fewest(tuple(lengths), (), 12)


def test_whole_documents_are_packed(docs, texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = Counter()
    for doc_id, text, *_ in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        want.update((doc_id, piece, start, ids[start : start + 512].tobytes()) for piece, start in enumerate(range(0, len(ids), 512)))
    packed = best_fit.pack_whole_documents(docs, VOCABULARY, 512).collect()
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.token_ids)) for r in packed) == want
    used = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id] and r.length == len(r.token_ids) // 4
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 512 and len(used) <= sum(used.values()) / 512 + 1


@pytest.mark.parametrize("text", ["a<|endoftext|>B", "<|startoftext|>", "x <|EndOfText|> y", "É<|endoftext|><|endoftext|> z's"])
def test_special_tokens_keep_their_ids(spark, text):
    want = Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids + [1]
    packed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), VOCABULARY).orderBy("start").collect()
    assert np.frombuffer(b"".join(r.token_ids for r in packed), dtype="<u4").tolist() == want


def test_no_rows(spark, docs):
    none = docs.where(F.lit(False))
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert collocations.find_collocations(none).count() == 0
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert best_fit.pack_whole_documents(none, VOCABULARY).count() == 0

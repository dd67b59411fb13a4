"""Packing of tokenised documents into training sequences of equal length and even attention cost.

Each task tokenises its share of the documents and packs it in groups of a few million tokens, so
nothing is shuffled. Attention costs a sequence ``length + length ** 2 / QUADRATIC_AT`` for every
document piece in it. Pieces go, longest first, to the sequence of lowest cost that still has room;
a piece that doesn't fit is cut and its rest goes on. A group's last tokens, too few for a whole
sequence, fill sequences of a power of two, so no padding is left.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfolio.llm.text_blocks import LOWER, text_blocks

#: At this length the quadratic part of a piece's attention cost equals the linear part.
QUADRATIC_AT = 1024
GROUP_TOKENS = 1 << 22
#: Ids of this many different words are kept by each worker; others are tokenised anew.
KNOWN_WORDS = 500_000
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

#: Unicode white space; str.split() would also split at the four separators x1c to x1f.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, np.ndarray, dict[str, bytes]]:
    """The vocabulary, which of its ids end a run of letters, digits or signs, and the ids of words met before.

    Its special tokens count as plain text here; ``tokenise`` parts texts at them.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, ends, {}


def _encode_words(words: list[str], path: str) -> list[bytes]:
    """Ids of each word. Words of letters only go in as one text, and the ids that end a run part them again."""
    tokenizer, ends, _ = _tokenizer(path)
    plain = [w for w in words if w.isalpha()]
    out = {}
    for k in range(0, len(plain), 4096):
        part = plain[k : k + 4096]
        ids = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
        stops = (4 * (np.flatnonzero(ends[ids]) + 1)).tolist()
        if len(stops) == len(part):
            raw = ids.tobytes()
            out.update(zip(part, map(raw.__getitem__, map(slice, [0, *stops[:-1]], stops))))
    rest = [w for w in words if w not in out]
    out.update(zip(rest, (np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
    return [out[w] for w in words]


def encode_texts(texts: list[str], path: str) -> list[bytes]:
    """Token ids of each text as little-endian 32-bit numbers.

    The vocabulary joins nothing over white space, nor letters with the signs after them, so each
    word, and each word without its closing punctuation, is looked up once.
    """
    known = _tokenizer(path)[2]
    split = [_WHITE_SPACE.split(t) if _SEPARATORS.search(t) else t.split() for t in texts]
    new = set().union(*split).difference(known)
    parts = {}
    for word in new:
        stem = word.rstrip(".,;:!?")
        parts[word] = (stem, word[len(stem) :]) if stem and stem[-1].isalpha() else (word, "")
    stems = list({p for pair in parts.values() for p in pair}.difference(known))
    known.update(zip(stems, _encode_words(stems, path)))
    known.update([(word, known[stem] + known[tail]) for word, (stem, tail) in parts.items() if tail])
    out = [b"".join(map(known.__getitem__, words)) for words in split]
    if len(known) > KNOWN_WORDS:
        for word in new.union(stems):
            known.pop(word, None)
    return out


def _encode_parts(text: str, special: dict[str, bytes], path: str) -> bytes:
    """Ids of a text that holds special tokens, which part it before anything else happens."""
    parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text)
    return b"".join(special[part] if k % 2 else encode_texts([part], path)[0] for k, part in enumerate(parts))


def tokenise(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int | None, bytes]]:
    """Id and token ids of every document, ``end_id`` last; null texts count as empty."""
    end = np.array([end_id], dtype="<u4").tobytes()
    added = _tokenizer(path)[0].get_added_tokens_decoder()
    special = {token.content: np.array([i], dtype="<u4").tobytes() for i, token in added.items() if token.special}
    for batch in batches:
        for row, stop, data, offsets in text_blocks(batch.column("text"), 1 << 21):
            combining = ((data == 0xCC) | (data == 0xCD)).any()  # marks may join a capital and its small letter differently
            cuts = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
            raw = data.tobytes()
            lower = raw if combining else LOWER[data].tobytes()
            encoded = encode_texts([lower[a:b].decode("utf-8", "replace") for a, b in cuts], path)
            if any(token.encode() in raw for token in special):
                for k, text in enumerate(raw[a:b].decode("utf-8", "replace") for a, b in cuts):
                    if any(token in text for token in special):
                        encoded[k] = _encode_parts(text, special, path)
            yield from zip(batch.column("doc_id").slice(row, stop - row).to_pylist(), (ids + end for ids in encoded))


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all tokens of documents of these lengths: ``(document, start, length, sequence, offset)`` for each piece.

    Sequences hold ``capacity`` tokens exactly, but for a few last ones whose lengths are powers of two.
    """
    full, rest = divmod(sum(lengths), capacity)
    open_, pieces = [(0.0, s, 0) for s in range(full)], []
    tails = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    waiting = [(-min(capacity, n - at), doc, at) for doc, n in enumerate(lengths) for at in range(0, n, capacity)]
    heapq.heapify(waiting)
    tail, used = full, 0
    while waiting:
        size, doc, start = heapq.heappop(waiting)
        size = -size
        if open_:
            cost, sequence, offset = heapq.heappop(open_)
            length = min(size, capacity - offset)
            if offset + length < capacity:
                heapq.heappush(open_, (cost + length + length * length / QUADRATIC_AT, sequence, offset + length))
        else:
            sequence, offset = tail, used
            length = min(size, tails[tail - full] - used)
            used += length
            if used == tails[tail - full]:
                tail, used = tail + 1, 0
        pieces.append((doc, start, length, sequence, offset))
        if length < size:
            heapq.heappush(waiting, (length - size, doc, start + length))
    return pieces


def _pack(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 36
    docs: list[tuple[int | None, bytes]] = []
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal first, held
        pieces = assign([len(ids) // 4 for _, ids in docs], capacity)
        for k in range(0, len(pieces), 4096):
            part = pieces[k : k + 4096]
            doc, start, length, sequence, offset = zip(*part)
            columns = [pa.array([docs[d][0] for d in doc], pa.int64()), pa.array(start), pa.array(length), pa.array([len(docs[d][1]) // 4 for d in doc])]
            columns += [pa.array([first + s for s in sequence]), pa.array(offset), pa.array([docs[d][1][4 * a : 4 * (a + n)] for d, a, n, _, _ in part], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SCHEMA.split(", ")])
        first += max(p[3] for p in pieces) + 1
        docs.clear()
        held = 0

    for doc_id, tokens in tokenise(batches, path, end_id):
        docs.append((doc_id, tokens))
        held += len(tokens) // 4
        if held >= GROUP_TOKENS:
            yield from flush()
    if docs:
        yield from flush()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of all rows of ``docs(doc_id, text, ...)``, placed in sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a word-level vocabulary file that every worker can read; each
    document ends with ``end_id``. A null or blank text is that one token; rows that repeat are
    packed each. Returns ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``token_ids`` as little-endian
    unsigned 32-bit numbers. Sequence numbers are unique but not consecutive.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(partial(_pack, path=tokenizer, capacity=capacity, end_id=end_id), SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

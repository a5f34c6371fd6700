"""Packing tokenized documents into training sequences of equal cost."""

from __future__ import annotations

import string
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

PUNCTUATION = string.punctuation.encode()
CACHED_WORDS = 200_000
SEQUENCE_BITS = 24  # of a sequence's number in its group


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins words across white space.

    ``tokenizer`` must ignore case and mark word ends by ``</w>``. Each distinct
    word is encoded once and remembered in ``known``. When that is full it
    stays as it is: the first words met are mostly the frequent ones.
    """

    def __init__(self, tokenizer: Tokenizer, known: dict[bytes, bytes]):
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.tokenizer, self.known = tokenizer, known

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian unsigned 32-bit numbers."""
        # Lower case saves words, but must not come before a letter is joined with an accent (U+0300 to U+036F) after it.
        split = [(text if b"\xcc" in text or b"\xcd" in text else text.lower()).split() for text in texts]
        new = self._learn(set().union(*split) - self.known.keys())
        self.known.update(new)
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > CACHED_WORDS:
            for word in new:
                del self.known[word]
        return ids

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Encode words; punctuation after a letter or digit is a token of its own.

        The tokenizer sees normalised, lower-cased words: İ ends in a combining dot there, which joins what follows.
        """
        whole, apart = [], []
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if stem == word or b"<|" in word or not (stem[-1:].isalnum() or normalize("NFC", stem.decode("utf-8", "replace")).lower()[-1:].isalnum()):
                whole.append(word)
            else:
                apart.append(word)
        stems = [word.rstrip(PUNCTUATION) for word in apart]
        tails = [word[len(stem):] for word, stem in zip(apart, stems)]
        new = self._encode_parts(set().union(whole, stems, tails) - self.known.keys())
        known = self.known
        new.update(zip(apart, [(new.get(stem) or known[stem]) + (new.get(tail) or known[tail]) for stem, tail in zip(stems, tails)]))
        return new

    def _encode_parts(self, parts: set[bytes]) -> dict[bytes, bytes]:
        encoded, plain, other = {}, [], []
        for part in parts:
            (plain if part.isalpha() or part.decode("utf-8", "replace").isalpha() else other).append(part)
        # Words of letters alone have one end each, so many are encoded as one text.
        for start in range(0, len(plain), 1000):
            some = plain[start:start + 1000]
            ids = np.array(self.tokenizer.encode(b" ".join(some).decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4")
            ends = (4 * np.flatnonzero(self.word_ends[ids]) + 4).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                encoded.update(zip(some, [data[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                other += some
        rest = self.tokenizer.encode_batch([part.decode("utf-8", "replace") for part in other], add_special_tokens=False)
        encoded.update(zip(other, [np.array(e.ids, "<u4").tobytes() for e in rest]))
        return encoded


def tokenize_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int) -> DataFrame:
    """Token ids of every document, in pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``doc_tokens`` (all its ids) and ``ids`` (little-endian unsigned 32-bit
    numbers). Each document ends with ``end_id``; a null text has that id alone.
    """
    # Each worker process unpacks the broadcast once, so its tasks share the words they learn.
    shared = docs.sparkSession.sparkContext.broadcast((Tokenizer.from_file(tokenizer_path), {}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(*shared.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start in range(0, len(batch), 1024):
                rows = batch.slice(start, 1024)
                pieces = []
                for doc_id, ids in zip(rows.column(0).to_pylist(), tokenizer.encode([t.as_py() or b"" for t in rows.column(1)])):
                    ids += end
                    pieces += [(doc_id, at // 4, len(ids) // 4, ids[at:at + 4 * max_tokens]) for at in range(0, len(ids), 4 * max_tokens)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "start", "doc_tokens", "ids"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(encode, "doc_id bigint, start bigint, doc_tokens bigint, ids binary")


def balance(lengths: np.ndarray, max_tokens: int, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Place pieces into as few sequences as their tokens need, at even cost.

    A piece of n tokens costs n + ``quadratic`` n^2. The longest come first; each
    goes to the cheapest sequence with room for it. One that fits nowhere whole is
    cut to fill the sequence with the most room. Returns (piece, tokens of it
    placed before, tokens placed, sequence).
    """
    room = np.full(-(-int(lengths.sum()) // max_tokens), max_tokens)
    cost = np.zeros(len(room))
    placed = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        done, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            target = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            take = min(left, int(room[target]))
            placed.append((piece, done, take, target))
            room[target] -= take
            cost[target] += take + quadratic * take**2
            done, left = done + take, left - take
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, max_tokens: int = 4096, hidden_size: int = 2048, group_bytes: int = 8 << 20) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``max_tokens``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Sequences take
    about equal time in training: a piece costs its tokens plus the attention among
    them, which for a model of width d adds n^2 / 6d.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its ids before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence, gapless from 0) and ``ids`` (little-endian unsigned 32-bit numbers).
    Null and empty texts hold the end id alone. Repeated rows are packed as often as
    they occur, and an empty table gives no sequences.

    Documents are dealt at random into groups of about ``group_bytes`` of text,
    each packed by one task; only the last sequence of a group can have padding to
    speak of. Long documents are cut first, so their pieces spread over groups.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    groups = -(-text_bytes // group_bytes) or 1
    pieces = tokenize_documents(docs, tokenizer_path, end_id, max_tokens)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        order = sorted(range(len(table)), key=lambda i: (table["doc_id"][i].as_py() or 0, table["start"][i].as_py()))
        table = table.take(order).combine_chunks()
        starts, ids = table["start"].to_numpy(), table["ids"].to_pylist()
        lengths = np.array([len(x) // 4 for x in ids])
        placed = balance(lengths, max_tokens, 1 / (6 * hidden_size))
        piece, done, taken, sequence = (np.array(x, np.int64) for x in zip(*placed))
        offsets, filled = [], {}
        for s, n in zip(sequence.tolist(), taken.tolist()):
            offsets.append(filled.get(s, 0))
            filled[s] = offsets[-1] + n
        first = table["group"][0].as_py() << SEQUENCE_BITS
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(piece)), "start": starts[piece] + done, "length": taken,
            "doc_tokens": table["doc_tokens"].take(pa.array(piece)), "sequence_id": first + sequence, "offset": pa.array(offsets, pa.int64()),
            "ids": pa.array([ids[p][4 * a:4 * (a + n)] for p, a, n in zip(piece, done, taken)], pa.binary()),
        })

    return dealt.groupBy("group").applyInArrow(pack, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")

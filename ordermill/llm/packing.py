"""Packing token sequences of bounded length with swap-based local search."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.groups import map_groups
from ordermill.llm.staging import stage

#: Words whose ids a worker remembers.
REMEMBERED = 800_000


@cache
def _encoder(path: str):
    """The tokenizer, which of its tokens end a word, and the words known so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, ends, {}


def _learn(path: str, new: list[str]) -> None:
    """Look up the ids of ``new`` words.

    Words of letters alone are encoded together, in lower case if ASCII, and
    told apart by the tokens that end a word; a full stop or comma behind one is
    a token of its own.
    """
    tokenizer, ends, known = _encoder(path)
    plain, rest = {}, []
    for w in new:
        stem = w[:-1] if w[-1:] in (",", ".") else w
        if stem.isalpha():
            plain[w] = stem.lower() if stem.isascii() else stem
        else:
            rest.append(w)
    stems = [s for s in dict.fromkeys(plain.values()) if s not in known]
    if stems:
        ids = np.array(tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ends[ids]) + 1
        if len(cuts) == len(stems):
            raw, at = ids.tobytes(), 0
            for s, cut in zip(stems, (4 * cuts).tolist()):
                known[s] = raw[at:cut]
                at = cut
        else:
            rest += stems + [w for w, s in plain.items() if s not in known]
    rest += [x for x in (",", ".") if x not in known]
    for w, e in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
        known[w] = np.array(e.ids, "<u4").tobytes()
    for w, s in plain.items():
        if w not in known:
            known[w] = known[s] + (known[w[-1]] if w[-1] in (",", ".") else b"")


def token_ids(path: str, texts: list[str]) -> Iterator[bytes]:
    """Ids of each text as little-endian 32-bit integers, for a tokenizer that drops white space.

    No token of such a tokenizer spans white space, so the ids of a text are
    those of its words, which are looked up once each.
    """
    known = _encoder(path)[2]
    for text in texts:
        words = text.replace("\n", " ").split(" ")
        if len(known) > REMEMBERED:
            known.clear()
        found = list(map(known.get, words))
        if None in found:
            _learn(path, list({w for w, ids in zip(words, found) if ids is None}))
            found = map(known.get, words)
        yield b"".join(found)


class Bins:
    """Bins of one capacity; holds for each bin its items by number."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bin = self._best_fit()
        self.free = capacity - np.bincount(self.bin, sizes, self.bin.max() + 1).astype(int) if len(sizes) else np.empty(0, int)

    def _best_fit(self) -> np.ndarray:
        """Largest items first, each into the fullest bin that takes it."""
        out, with_room, open_, count = np.empty(len(self.sizes), int), [[] for _ in range(self.capacity + 1)], 0, 0
        for i in np.argsort(-self.sizes, kind="stable"):
            size = int(self.sizes[i])
            fits = open_ >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                b = with_room[room].pop()
                if not with_room[room]:
                    open_ ^= 1 << room
            else:
                room, b, count = self.capacity, count, count + 1
            out[i] = b
            room -= size
            if room:
                with_room[room].append(b)
                open_ |= 1 << room
        return out

    def _move(self, item: int, to: int) -> None:
        self.free[self.bin[item]] += self.sizes[item]
        self.free[to] -= self.sizes[item]
        self.bin[item] = to

    def improve(self, patience: int = 30) -> None:
        """Empty the emptiest bins into other underfull ones.

        An item moves to a bin with room for it, changes places with a smaller
        one, or two of them with one, always into a fuller bin, so that the sum
        of squared fills grows.  The search ends when the room left cannot
        save a bin, or ``patience`` bins in a row could not be emptied.
        """
        failed, tried = 0, set()
        while failed < patience:
            under = np.flatnonzero((self.free > 0) & (self.free < self.capacity))
            if self.free[under].sum() < self.capacity:
                return
            left = [b for b in under[np.argsort(-self.free[under], kind="stable")][:len(tried) + 1] if b not in tried]
            if not left:
                return
            if self._emptied(left[0], under):
                failed = 0
            else:
                failed += 1
                tried.add(left[0])

    def _emptied(self, source: int, under: np.ndarray) -> bool:
        others = np.zeros(len(self.free), bool)
        others[under] = True
        others[source] = False
        items = np.flatnonzero(others[self.bin])
        mine = list(np.flatnonzero(self.bin == source))
        changed = True
        while mine and changed:
            changed = False
            for a in sorted(mine, key=lambda i: -self.sizes[i]):
                room = np.where(others, self.free, -1)
                fits = np.flatnonzero(room >= self.sizes[a])
                if len(fits):
                    self._move(a, fits[np.argmin(room[fits])])
                    items = np.append(items, a)
                    mine.remove(a)
                    changed = True
                    break
                pairs = [(a,)] + [(a, b) for b in mine if b > a]
                for out in pairs:
                    gain = self.sizes[list(out)].sum() - self.sizes[items]
                    good = (gain > 0) & (gain <= self.free[self.bin[items]]) & (self.free[self.bin[items]] <= self.free[source])
                    if good.any():
                        k = int(np.argmax(np.where(good, gain, -1)))
                        back, to = items[k], self.bin[items[k]]
                        self._move(back, source)
                        for x in out:
                            self._move(x, to)
                            mine.remove(x)
                        items = np.append(np.delete(items, k), out)
                        mine.append(back)
                        changed = True
                        break
                if changed:
                    break
        return not mine


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text", bucket_rows: int = 40_000) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the search finds.

    Each document is its tokens and ``end_id``; only longer ones are cut, into
    pieces of ``capacity``.  Texts are tokenised where they are read, and only
    the sizes of the pieces travel: they are dealt at random into buckets of
    about ``bucket_rows`` pieces that are packed on their own, which costs at
    most about one sequence a bucket.

    Returns a row for each piece: ``doc_id, piece, start`` (tokens before it),
    ``length, ids_crc32, sequence_id, offset``.  A null or empty text is its
    ``end_id`` alone; repeated rows are packed as often as they occur; an empty
    table gives no rows.  ``tokenizer`` is a file that all executors can read,
    by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, ids in zip(batch.id, token_ids(path, [x or "" for x in batch.text])):
                ids += last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    pieces = stage(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
                   .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
                   .withColumn("_row", F.monotonically_increasing_id()))
    buckets = max(1, -(-pieces.count() // bucket_rows))

    def pack(bucket: pd.DataFrame) -> pd.DataFrame:
        bins = Bins(bucket.length.to_numpy(), capacity)
        bins.improve()
        out = bucket.assign(sequence_id=bucket.bucket.astype("int64") * (1 << 32) + bins.bin)
        before = out.groupby("sequence_id").length.cumsum() - out.length
        return out.assign(offset=before)[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("_row"), F.lit(buckets)).cast("int")).drop("_row")
    return map_groups(dealt, ["bucket"], pack,
                      "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

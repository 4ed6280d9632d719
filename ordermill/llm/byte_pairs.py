"""Byte-pair encoding of whole texts, and decoding."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text of plain characters into words.
WORD = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?(?:[^\W\d_]+|\d+|(?:[^\s\w]|_)+)|\s+(?!\S)|\s+""")
#: Words whose ids a worker remembers, and characters of text that are encoded together.
REMEMBERED, SPAN = 800_000, 1 << 21
#: Places of a pair from which on they are joined at once.
MANY = 32


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable bytes stand for themselves, others come after 255."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}


class Merges:
    """The merges of a vocabulary, and an index of pairs that applies them to many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        ids, letters = file["model"]["vocab"], byte_letters()
        self.size = max([*ids.values(), *(t["id"] for t in file["added_tokens"])]) + 1
        self.tokens = [b""] * self.size
        for token, i in ids.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.array([*(ids[letter] for letter in sorted(letters, key=letters.get)), -1])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.rules = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.rank = {a * self.size + b: rank for rank, (a, b, _) in enumerate(self.rules)}
        self.first_rank = np.array([[self.rank.get(a * self.size + b, -1) for b in self.byte_ids.tolist()]
                                    for a in self.byte_ids.tolist()])
        self.first_rank[-1] = self.first_rank[:, -1] = -1
        made = {new: rank for rank, (*_, new) in enumerate(self.rules)}
        if any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(self.rules)):
            raise ValueError(f"{path}: a merge stands before those that make its parts")

    def encode(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word as 32-bit integers.

        Every pair that a merge joins is listed with all its places in all
        words.  The merge of lowest rank is applied to its whole list, from left
        to right, and the new pairs beside each joined one are added to their
        lists.  A merge only makes pairs of higher rank, so each list is
        complete when its turn comes.
        """
        ends = np.cumsum([0, *map(len, words)])
        letters = np.insert(np.frombuffer(b"".join(words), np.uint8).astype(int), ends, 256)  # 256 stands between words
        first = self.first_rank[letters[:-1], letters[1:]]
        paired = np.flatnonzero(first >= 0)
        paired = paired[np.argsort(first[paired], kind="stable")]
        active, cuts = np.unique(first[paired], return_index=True)
        places = dict(zip(active.tolist(), (x.tolist() for x in np.split(paired, cuts[1:]))))
        active, size, rank_of = active.tolist(), self.size, self.rank.get
        # arrays that single places and whole lists both read and write
        ids, before, after = (array("q", x.tobytes()) for x in (
            self.byte_ids[letters], np.arange(-1, len(letters) - 1), np.arange(1, len(letters) + 1)))
        all_ids, all_before, all_after = (np.frombuffer(x, np.int64) for x in (ids, before, after))

        def add(pairs: Iterable[tuple[int | None, int]]) -> None:
            for rank, at in pairs:
                if rank in places:
                    places[rank].append(at)
                elif rank is not None:
                    places[rank] = [at]
                    heappush(active, rank)

        while active:
            rank = heappop(active)
            left, right, new = self.rules[rank]
            spots = places.pop(rank)
            if len(spots) >= MANY and left != right:  # such pairs never overlap
                at = np.unique(spots)
                at = at[(all_ids[at] == left) & (all_ids[all_after[at]] == right)]
                gone = all_after[at]
                ahead = all_after[gone]
                all_ids[at], all_ids[gone] = new, -2
                all_after[at], all_before[ahead] = ahead, at
                behind = all_before[at]
                for near, pair, place in ((all_ids[behind], all_ids[behind] * size + new, behind), (all_ids[ahead], new * size + all_ids[ahead], at)):
                    add(zip(map(rank_of, pair[near >= 0].tolist()), place[near >= 0].tolist()))
                continue
            for at in sorted(spots):
                gone = after[at]
                if ids[at] != left or ids[gone] != right:
                    continue  # an earlier merge took one of them
                ids[at], ids[gone] = new, -2
                behind, ahead = before[at], after[gone]
                after[at], before[ahead] = ahead, at
                a, b = ids[behind], ids[ahead]
                if a >= 0 and (rank := rank_of(a * size + new)) is not None:
                    add(((rank, behind),))
                if b >= 0 and (rank := rank_of(new * size + b)) is not None:
                    add(((rank, at),))
        left = all_ids.astype(np.int32)
        left = left[left != -2]
        cuts = (4 * np.flatnonzero(left == -1)).tolist()
        raw = left.tobytes()
        return (raw[a + 4:b] for a, b in zip(cuts, islice(cuts, 1, None)))


@cache
def _merges(path: str) -> tuple[Merges, dict[str, bytes], re.Pattern | None, set[str], object]:
    from tokenizers import pre_tokenizers

    merges = Merges(path)
    special = re.compile("(" + "|".join(map(re.escape, merges.special)) + ")") if merges.special else None
    return merges, {}, special, set(), pre_tokenizers.ByteLevel(add_prefix_space=False)


def split_words(text: str, plain: set[str], reference) -> list[str]:
    """The words of a text.

    ``WORD`` is right for nearly all characters, and those found to be plain are
    remembered.  Fractions and the like count as letters there, and the newest
    letters are not known to every library, so texts with such characters are
    split by ``reference``.
    """
    new = set(text) - plain
    if new:
        plain.update(c for c in new if unicodedata.category(c) not in ("Cn", "Nl", "No") and c not in "\x1c\x1d\x1e\x1f")
        if not new <= plain:
            return [text[a:b] for _, (a, b) in reference.pre_tokenize_str(text)]
    return WORD.findall(text)


def _encoded(path: str, texts: Iterable[str]) -> Iterator[bytes]:
    """Ids of each text; a span of texts shares one index of pairs for its new words."""
    merges, known, special, *split = _merges(path)
    for token, i in merges.special.items():
        known[token] = np.int32(i).tobytes()
    found: list[list[str]] = []
    held = 0

    def flush() -> Iterator[bytes]:
        new = list(set().union(*found) - known.keys())
        known.update(zip(new, merges.encode([w.encode() for w in new])))
        for words in found:
            yield b"".join(map(known.__getitem__, words))

    for text in texts:
        parts = special.split(text) if special else [text]
        found.append([w for k, part in enumerate(parts) for w in ([part] if k % 2 else split_words(part, *split))]
                     if len(parts) > 1 else split_words(text, *split))
        held += len(text)
        if held >= SPAN:
            yield from flush()
            found, held = [], 0
            if len(known) > REMEMBERED:
                known.clear()
                known.update((token, np.int32(i).tobytes()) for token, i in merges.special.items())
    yield from flush()


def vocabulary(path: str | None) -> str:
    """``path``, or ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(text: str | Column, tokenizer: str | None = None) -> Column:
    """Token ids of a text as ``array<int>``; none for a null or empty text."""
    path = vocabulary(tokenizer)

    @F.arrow_udf("array<int>")
    def ids(text: pa.Array) -> pa.Array:
        raw = list(_encoded(path, (x or "" for x in text.to_pylist())))
        ends = np.cumsum([0, *(len(x) // 4 for x in raw)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(raw), np.int32)))

    return ids(text)


def decode(ids: str | Column, tokenizer: str | None = None) -> Column:
    """The text of token ids, special tokens included; bytes that form no character become U+FFFD, unknown ids nothing."""
    path = vocabulary(tokenizer)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        tokens = [*_merges(path)[0].tokens, b""]
        flat = ids.values.fill_null(-1).to_numpy()
        flat = np.where((flat < 0) | (flat >= len(tokens)), len(tokens) - 1, flat)
        ends = ids.offsets.to_numpy().tolist()
        return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace")
                         for a, b in zip(ends, islice(ends, 1, None))], pa.string())

    return text(ids)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the token ``ids`` of its whole text and the text ``decoded`` from them.

    ``tokenizer`` is a vocabulary file that all executors can read.  Strings of
    special tokens become their tokens.  A null or empty text has no ids and
    decodes to an empty text; repeated rows give equal rows; an empty table
    gives none.  Columns named ``ids`` or ``decoded`` are replaced.
    """
    return docs.withColumn("ids", encode(text, tokenizer)).withColumn("decoded", decode("ids", tokenizer))

"""Byte-level BPE encoding and decoding with a ready vocabulary.

A partition's texts are split into words, and every word that is new to the
partition is merged together with the others: an index maps each mergeable pair
of neighbouring tokens to all positions where it stands, and the pairs are
applied in the order of their ranks.  Applying one changes the lists of the
pairs around it and nothing else.  As a merge only ever builds on merges of
lower rank, this gives each word what merging it alone would give.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.llm.text import read_table

#: How byte-level BPE cuts text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose tokens a task remembers; beyond that it starts anew.
REMEMBERED = 400_000


def _bytes_of_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a ``tokenizers`` JSON file of byte-level BPE."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        ids = parsed["model"]["vocab"]
        letters = _bytes_of_letters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.bytes_of[i] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.of_byte = [0] * 256
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        self.words = regex.compile(SPLIT)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def split(self, text: str) -> list[str]:
        """Words of ``text``; a special token is a word of its own."""
        if self.cut is None or not self.cut.search(text):
            return self.words.findall(text)
        parts = self.cut.split(text)
        return [w for part in parts for w in ([part] if part in self.special else self.words.findall(part))]

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """Token ids of each word, merged over all words together."""
        tokens: list[int] = []
        starts = [0]
        for word in words:
            if word in self.special:
                tokens.append(self.special[word])
            else:
                tokens.extend(map(self.of_byte.__getitem__, word.encode()))
            tokens.append(-1)
            starts.append(len(tokens))
        rank, merged = self.rank, self.merged
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        where: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(tokens, tokens[1:])):
            if (r := rank.get(pair)) is not None:
                where.setdefault(r, []).append(at)
        active = list(where)
        heapify(active)
        while active:
            r = heappop(active)
            left, right, new = merged[r]
            for at in sorted(where.pop(r)):
                second = after[at]
                if tokens[at] != left or tokens[second] != right:
                    continue  # an earlier merge took one of the two
                tokens[at], tokens[second] = new, -2
                third = after[at] = after[second]
                before[third] = at
                first = before[at]
                for start, pair in ((first, (tokens[first], new)), (at, (new, tokens[third]))):
                    if start >= 0 and (s := rank.get(pair)) is not None:
                        if s not in where:
                            where[s] = []
                            heappush(active, s)
                        where[s].append(start)
        return [[t for t in tokens[a : b - 1] if t != -2] for a, b in zip(starts, starts[1:])]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, token_ids array<int>, decoded string)``, one row per row of ``docs``.

    The whole text is encoded; special tokens written out in it become their
    ids.  A NULL or empty text has no tokens and decodes to an empty text.
    Repeated rows are encoded each; other columns are ignored.  The tokenizer
    file is read here and sent to the tasks, which need no access to it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        known: dict[str, bytes] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                split = [vocabulary.split(text or "") for text in batch.column(1).to_pylist()]
                new = list({w for words in split for w in words if w not in known})
                if len(known) + len(new) > REMEMBERED:
                    known = {}
                    new = list({w for words in split for w in words})
                for word, ids in zip(new, vocabulary.encode_words(new), strict=True):
                    known[word] = np.array(ids, dtype=np.int32).tobytes()
                packed = [b"".join(map(known.__getitem__, words)) for words in split]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = np.frombuffer(b"".join(packed), dtype=np.int32)
                decoded = [vocabulary.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(decoded, pa.string())],
                    names=["doc_id", "token_ids", "decoded"],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, token_ids array<int>, decoded string"
    )


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text, for each document."""
    return encode_and_decode(docs, tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def token_digest_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's tokens; the folder of tokenizers defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))

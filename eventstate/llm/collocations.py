"""Phrases whose words stand together more often than chance, by Toivonen's mining.

A sample of the documents proposes phrases that seem frequent.  One pass over all
documents then counts these exactly, and with them their negative border: phrases that were
not proposed although both their first and their last words were.  A
phrase of the border that is frequent after all is a failure of the sample: it joins the known phrases, and
another pass counts what it lets in, until the border holds no frequent phrase.  So every
frequent phrase is found and counted in full, whatever the sample held.

Tasks know the proposed phrases as a filter of bounded size.  It may take a
phrase for a proposed one, which is then counted too, and never overlooks one; so its size
changes the work, not the result.  Phrases are told apart by 64-bit codes within a task
and by their words beyond it; border counts by code alone, as each frequent one is counted again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventstate.llm.text import read_table, written
from eventstate.llm.words import chunks, mixed, spans, word_codes
from eventstate.operators.lineage import saved

#: Occurrences from which a phrase is frequent.
LEAST_COUNT = 100
LONGEST = 5
#: Phrases returned for each language.
MOST = 2000
#: One in so many documents proposes phrases ...
SAMPLE_OF = 20
#: ... that it holds so many times as often as a phrase with the least count should stand there.
SAMPLE_SHARE = 0.3
#: The filter of proposed phrases has at most so many words of 64 bits.
FILTER_WORDS = 1 << 22
#: Bits of a code that the filter reads; beyond a task, codes have no others.
CODE_BITS = np.uint64((1 << 42) - 1)
#: Counts that a task hands over at once.
ROWS = 1 << 16

_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(b"\x20\x09"))

Filter = np.ndarray


def _filter_of(codes: DataFrame) -> Filter:
    """Filter that holds each ``code``; with more codes than fit well it lets more others pass."""
    words = 1 << 10
    while words < min(codes.count(), FILTER_WORDS):
        words *= 2
    place = F.expr(f"shiftright(code, 20) & {words - 1}")
    bits = F.expr(" | ".join(f"shiftleft(1L, int(shiftright(code, {k}) & 63))" for k in (0, 6, 12)))
    found = codes.groupBy(place.alias("place")).agg(F.bit_or(bits).alias("bits")).toArrow()
    table = np.zeros(words, dtype=np.uint64)
    table[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _among(codes: np.ndarray, filters: Sequence[Filter]) -> np.ndarray:
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (codes & low) | one << (codes >> np.uint64(6) & low) | one << (codes >> np.uint64(12) & low)
    found = np.zeros(len(codes), dtype=bool)
    for table in filters:
        found |= table[(codes >> np.uint64(20) & np.uint64(len(table) - 1)).astype(np.int64)] & bits == bits
    return found


def _phrases(data: np.ndarray, seed: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the code of the phrase from each word on, whether it is one, its start and its end."""
    starts, ends = spans(data, _IN_WORD)
    words = mixed(word_codes(data, starts, ends) ^ np.uint64(seed))
    pieces = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts]
    codes, whole = words, np.ones(len(words), dtype=bool)
    for k in range(longest):
        if k:
            codes = mixed(codes[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[k:])
            whole = pieces[k:] == pieces[:-k]
        yield codes, whole, starts[: len(codes)], ends[k:]


def _count_sample(docs: DataFrame, longest: int) -> DataFrame:
    """Occurrences of every phrase, as ``(code, n)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed, _, data in _texts_by_lang(batches):
            for codes, whole, _, _ in _phrases(data, seed, longest):
                different, n = np.unique(codes[whole] & CODE_BITS, return_counts=True)
                yield from _rows(code=different.view(np.int64), n=n)

    return docs.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _rows(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield from pa.table(columns).to_batches(max_chunksize=ROWS)


def _texts_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, np.ndarray]]:
    for batch in batches:
        langs = batch.column(0).to_pylist()
        texts = batch.column(1).to_pylist()
        for lang in sorted(set(langs)):
            seed = xxhash.xxh64_intdigest(lang.encode())
            for _, data, _ in chunks([text for text, own in zip(texts, langs, strict=True) if own == lang]):
                yield seed, lang, data


def _count_known(docs: DataFrame, filters: Sequence[Filter], longest: int) -> DataFrame:
    """Occurrences of what the last of ``filters`` lets in: ``(lang, phrase, code, n)``.

    Phrases that a filter holds come with their words, those of the border with their code alone.  A
    phrase that the earlier filters had let in the same way was counted with them and is left out.
    The words of each language are counted under an empty phrase in the first pass.
    """
    sent = docs.sparkSession.sparkContext.broadcast(list(filters))

    def count(seed: int, lang: str, data: np.ndarray) -> Iterator[pa.RecordBatch]:
        now, before = sent.value, sent.value[:-1]
        raw = data.tobytes()
        open_now = open_before = None
        for k, (codes, whole, starts, ends) in enumerate(_phrases(data, seed, longest)):
            if k == 0:
                if not before:
                    yield from rows(lang, [""], np.zeros(1, np.int64), np.array([len(codes)]))
                open_now, open_before = whole, np.full(len(whole), bool(before))
            else:
                open_now = open_now[:-1] & open_now[1:] & whole
                open_before = open_before[:-1] & open_before[1:] & whole
            at = np.flatnonzero(open_now)
            known, known_before = _among(codes[at], now), _among(codes[at], before)
            fresh = ~(open_before[at] & (known_before | ~known))
            border = codes[at[fresh & ~known]] & CODE_BITS
            yield from rows(None, None, *np.unique(border, return_counts=True))
            named = at[fresh & known]
            different, first, n = np.unique(codes[named], return_index=True, return_counts=True)
            for part in range(0, len(n), ROWS):
                own = slice(part, part + ROWS)
                some = named[first[own]]
                words = [b" ".join(raw[a:b].split()).decode() for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
                yield from rows(lang, words, np.zeros_like(different[own]), n[own])
            open_now = np.zeros_like(open_now)
            open_now[at] = known
            open_before[at] &= known_before

    def rows(lang: str | None, phrases: list[str] | None, codes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        named = phrases or [None] * len(n)
        yield from _rows(
            lang=pa.array([lang] * len(n), pa.string()), phrase=pa.array(named, pa.string()), code=codes.view(np.int64), n=n
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed, lang, data in _texts_by_lang(batches):
            yield from count(seed, lang, data)

    counted = docs.mapInArrow(run, "lang string, phrase string, code long, n long")
    return counted.groupBy("lang", "phrase", "code").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``(lang, phrase, a)``: every phrase of up to ``longest`` words that stands ``least_count`` times in a language.

    The row with an empty phrase counts all words of its language.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text"), F.lit("")))
    docs = docs.toDF("lang", "text")
    sample = docs.sample(1 / SAMPLE_OF, seed=7)
    least = max(1, round(SAMPLE_SHARE * least_count / SAMPLE_OF))
    fresh = saved(_count_sample(sample, longest).where(F.col("n") >= least).select("code"))
    filters: list[Filter] = []
    found = None
    while found is None or fresh.count():
        filters.append(_filter_of(fresh))
        counted = written(_count_known(docs, filters, longest).where((F.col("n") >= least_count) | (F.col("phrase") == "")))
        named = counted.where("phrase IS NOT NULL").select("lang", "phrase", F.col("n").alias("a"))
        found = named if found is None else found.unionByName(named)
        fresh = counted.where("phrase IS NULL").select("code")
    return found


def collocations(
    docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, most: int = MOST
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's phrases with the highest scores.

    A phrase of 2 to ``longest`` words that stands ``a`` times among the language's ``n`` words is cut where
    its parts, found ``l`` and ``r`` times, explain it best; its score is how many thousandths more often it stands there
    than its parts would meet by chance.  A phrase that only stands within one longer phrase is left out.  Letters A to
    Z count alike in both cases.  A NULL language is ``und``, a NULL text is empty, repeated rows count
    each, other columns are ignored; no rows, or none with frequent phrases, give an empty result.
    """
    counted = frequent_phrases(docs, least_count, longest)
    total = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    parts = counted.where("phrase <> ''")
    words = F.split("phrase", " ")
    phrases = parts.withColumn("words", words).where(F.size("words") > 1)

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    inner = (
        phrases.where(size > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
        .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    apart = phrases.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    cuts = apart.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right")
    )
    left, right = (parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)) for side, n in (("left", "l"), ("right", "r")))
    long = "CAST({} AS DECIMAL(18, 0))".format
    score = F.expr(f"(1000 * {long('a')} * {long('n')}) DIV ({long('l')} * {long('r')})")
    best = (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .join(total, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read_table(spark, tables_dir, "documents"))

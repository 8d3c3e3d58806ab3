"""How the sources of a language differ in the words they use.

Every source's shares of all terms are compared with those of each other source, in blocks of
terms.  The terms that set a source apart most are found through a dominance skyband: where
another term stands more often in the source and less often in the language, it
ranks ahead whatever the totals are.  So each partition keeps only terms that fewer than k
others outdo in this way, and the exact ranking reads the merged skybands alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventstate.llm.text import read_table, written
from eventstate.llm.words import CHUNK_BYTES, chunks, mixed, spans, word_codes

#: Documents of a language that must hold a term.
LEAST_DOCS = 30
#: Terms returned for each source.
MOST_TERMS = 50
#: Terms that one task compares between all sources of a language.
TERMS_IN_BLOCK = 4096

#: A term is a run of letters: A to Z in either case, and everything beyond ASCII.
_IN_TERM = (np.arange(256) >= 128) | np.isin(np.arange(256) & 0xDF, np.arange(65, 91)) & (np.arange(256) >= 65)


def _count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``, with an empty term for every source of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            numbers = {group: i for i, group in enumerate(dict.fromkeys(groups))}
            names = list(numbers)
            group_of = np.array([numbers[group] for group in groups])
            yield rows([names[i] for i in range(len(names))], [""] * len(names), np.zeros(len(names), int), np.bincount(group_of))
            for first, data, offsets in chunks(batch.column(2).to_pylist(), 2 * CHUNK_BYTES):
                starts, ends = spans(data, _IN_TERM)
                doc = np.searchsorted(offsets, starts, side="right") - 1
                codes = word_codes(data, starts, ends)
                # Each term once for each document, then once for each source.
                _, own, times = np.unique(mixed(codes + mixed(doc.astype(np.uint64))), return_index=True, return_counts=True)
                group = group_of[first + doc[own]]
                _, at, member = np.unique(
                    mixed(codes[own] + mixed(group.astype(np.uint64))), return_index=True, return_inverse=True
                )
                raw, some = data.tobytes(), own[at]
                terms = [raw[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
                n = np.bincount(member, times, minlength=len(at)).astype(np.int64)
                yield rows([names[i] for i in group[at].tolist()], terms, n, np.bincount(member, minlength=len(at)))

    def rows(groups: list[tuple[str, str]], terms: list[str], n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        langs, sources = [g[0] for g in groups], [g[1] for g in groups]
        columns = [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])

    counted = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def skyband(n: np.ndarray, total: np.ndarray, terms: list[str], k: int) -> list[int]:
    """Rows that fewer than ``k`` others outdo with at least their ``n``, at most their ``total`` and an earlier term."""
    name = np.empty(len(terms), dtype=np.int64)
    name[sorted(range(len(terms)), key=lambda i: terms[i].encode())] = np.arange(len(terms))
    order = np.lexsort((name, total, -n))
    kept: list[int] = []
    held = np.empty((2, 0), dtype=np.int64)  # those kept so far that can still count against a later row
    for start in range(0, len(order), 256):
        part = order[start : start + 256]
        rows = np.stack([total[part], name[part]])
        ahead = ((held[0] <= rows[0][:, None]) & (held[1] < rows[1][:, None])).sum(axis=1)
        open_, rows, ahead = part[ahead < k], rows[:, ahead < k], ahead[ahead < k]
        earlier = np.tri(len(open_), k=-1, dtype=bool)
        ahead = ahead + ((rows[0] <= rows[0][:, None]) & (rows[1] < rows[1][:, None]) & earlier).sum(axis=1)
        kept.extend(open_[ahead < k].tolist())
        held = np.concatenate([held, rows[:, ahead < k]], axis=1)
        if held.shape[1] > 16 * k:  # what k others outdo in both fields adds nothing to them
            outdone = ((held[0] <= held[0][:, None]) & (held[1] < held[1][:, None])).sum(axis=1)
            held = held[:, outdone < k]
    return kept


def _skybands(terms: DataFrame, k: int) -> DataFrame:
    """Of ``(lang, source, term, n, lang_n)``, each partition's skyband for every source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], pa.Table] = {}
        waiting: dict[tuple[str, str], list[pa.Table]] = {}
        schema = None

        def shrink(group: tuple[str, str]) -> None:
            rows = pa.concat_tables([*([held[group]] if group in held else []), *waiting.pop(group)])
            n, total = rows.column("n").to_numpy(), rows.column("lang_n").to_numpy()
            held[group] = rows.take(skyband(n, total, rows.column("term").to_pylist(), k))

        for batch in batches:
            schema = batch.schema
            table = pa.Table.from_batches([batch])
            groups = list(zip(table.column("lang").to_pylist(), table.column("source").to_pylist(), strict=True))
            places: dict[tuple[str, str], list[int]] = {}
            for i, group in enumerate(groups):
                places.setdefault(group, []).append(i)
            for group, own in places.items():
                waiting.setdefault(group, []).append(table.take(own))
                if sum(part.num_rows for part in waiting[group]) > 50_000:
                    shrink(group)
        for group in list(waiting):
            shrink(group)
        for table in held.values():
            yield from table.cast(schema).to_batches()

    return terms.mapInArrow(run, terms.schema)


def _share(n: Column, all_terms: Column, different: Column) -> Column:
    """Smoothed share of a term in billionths plus one, from its count, that of all terms and how many there are."""
    n, all_terms, different = (c.cast("decimal(18,0)") for c in (n, all_terms, different))
    part = F.lit(10**9).cast("decimal(10,0)") * (n + 5)
    return F.call_function("div", part, all_terms + different * 5) + 1


def _differences(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: summed differences between the shares of each two sources.

    ``terms`` has the shares ``p`` of the terms that a source uses, ``sources`` the share ``p0`` of
    all others.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("different") / TERMS_IN_BLOCK)).cast("int")
    placed = terms.withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int")).select("lang", "block", "source", "term", "p")
    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).select("lang", "block", "source", "p0")

    def compare(used: pa.Table, given: pa.Table) -> pa.Table:
        names = given.column("source").to_pylist()
        place = {name: i for i, name in enumerate(names)}
        different = used.column("term").combine_chunks().dictionary_encode()
        shares = np.tile(given.column("p0").to_numpy(), (len(different.dictionary), 1))
        at = [place[name] for name in used.column("source").to_pylist()]
        shares[different.indices.to_numpy(), at] = used.column("p").to_numpy()
        value = np.array([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(names))], dtype=np.int64).reshape(-1)
        langs = pa.array([given.column("lang")[0].as_py()] * len(value), pa.string())
        return pa.table(
            {"lang": langs, "source": pa.array(np.repeat(names, len(names)).tolist(), pa.string()), "item": pa.array(names * len(names), pa.string()), "value": value}
        )

    by = ("lang", "block")
    compared = placed.groupBy(*by).cogroup(everywhere.groupBy(*by)).applyInArrow(compare, "lang string, source string, item string, value long")
    return compared.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_audit(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets the sources of each language apart.

    Rows with the part ``pair`` rank the other sources by how much their terms differ, rows with the part ``term`` the
    terms that the source uses more than its language, at most ``most_terms`` of them.  Only terms that ``least_docs`` documents of the
    language hold count.  NULL texts, languages and sources are empty; repeated rows count each; a source
    without terms is compared as well; no rows give an empty result.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    over = Window.partitionBy("lang", "term")
    kept = written(
        _count_terms(docs.select(*text))
        .withColumns({"lang_docs": F.sum("docs").over(over), "lang_n": F.sum("n").over(over)})
        .where((F.col("lang_docs") >= least_docs) | (F.col("term") == ""))
        .select("lang", "source", "term", "n", "lang_n")
    )
    terms = kept.where("term <> ''")
    by_lang = terms.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_all"), F.count(F.lit(1)).alias("different"))
    zero = F.lit(0).cast("long")
    sources = written(
        kept.groupBy("lang", "source")
        .agg(F.sum("n").alias("all"))
        .join(by_lang, "lang", "left")
        .select("lang", "source", "all", F.coalesce("lang_all", zero).alias("lang_all"), F.coalesce("different", zero).alias("different"))
    )
    p = _share(F.col("n"), F.col("all"), F.col("different")).alias("p")
    used = terms.join(sources, ["lang", "source"]).select("lang", "source", "term", "different", p)
    rest = sources.withColumn("p0", F.when(F.col("different") > 0, _share(zero, F.col("all"), F.col("different"))).otherwise(0))
    pairs = _differences(used, rest).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    q = _share(F.col("lang_n"), F.col("lang_all"), F.col("different"))
    leading = (
        _skybands(terms, most_terms)
        .join(sources, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (p - q).alias("value"))
        .where("value > 0")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = [rows.withColumn("rank", rank) for rows in (pairs, leading)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms))


def source_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ."""
    return source_audit(read_table(spark, tables_dir, "documents"))

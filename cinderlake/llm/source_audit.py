"""Compare the word use of a corpus's sources, language by language.

Terms are counted by sorting pointers. Every term's first byte in a block of texts is a pointer
into the block's bytes; a multikey quicksort orders the pointers by eight bytes at a time, looking
further only where several terms are still equal. Runs of equal terms then give their occurrences
in each source and the number of documents that hold them. Spark adds up the blocks' counts.

All shares are whole billionths, so results don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.llm.word_arrays import LETTERS, MOST_STEPS, Words, find_words, slices

SCALE = 1_000_000_000
COUNTS = "lang string, source string, term string, n long, docs long"


def equal_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """An order of the words in which equal ones stand together, and where each such run begins."""
    everything = np.arange(len(words.starts))
    key = words.step(0, everything)
    order = np.argsort(key)
    opens = np.ones(len(order), bool)
    opens[1:] = key[order[1:]] != key[order[:-1]]
    for at in range(1, MOST_STEPS + 1):
        firsts = np.flatnonzero(opens)
        if not len(firsts):
            break
        sizes = np.diff(firsts, append=len(order))
        longer = np.logical_or.reduceat(words.lengths[order] > 8 * at, firsts) & (sizes > 1)
        places = np.flatnonzero(np.repeat(longer, sizes))
        if not len(places):
            break
        run = np.repeat(np.arange(len(firsts)), sizes)[places]
        key = words.step(at, order[places]) if at < MOST_STEPS else words.rest(order[places])
        sort = np.lexsort((key, run))
        order[places] = order[places][sort]
        opens[places[1:]] |= key[sort][1:] != key[sort][:-1]
    return order, opens


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each source, for one block of texts after another."""
    for batch in slices(batches):
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        names = sorted(set(map(tuple, (g.values() for g in groups.to_pylist()))))
        number = {name: i for i, name in enumerate(names)}
        group = np.array([number[tuple(g.values())] for g in groups.to_pylist()])
        words = find_words(batch.column("text"), LETTERS)
        if not len(words.starts):
            continue
        order, opens = equal_runs(words)
        by_group = np.argsort(group, kind="stable")
        place = np.empty(len(group), np.int64)
        place[by_group] = np.arange(len(group))
        # One number for each pair of term and document, with the documents of a source side by side.
        pairs = (np.cumsum(opens) - 1) * len(group) + place[words.rows[order]]
        pairs.sort()
        firsts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        times = np.diff(firsts, append=len(pairs))
        term, source = pairs[firsts] // len(group), group[by_group][pairs[firsts] % len(group)]
        edges = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (source[1:] != source[:-1]))))
        texts = words.texts(order[opens])
        lang, name = (pa.array([n[i] for n in names]).take(pa.array(source[edges])) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [lang, name, texts.take(pa.array(term[edges])), pa.array(np.add.reduceat(times, edges)), pa.array(np.diff(edges, append=len(firsts)))],
            ["lang", "source", "term", "n", "docs"])


def share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE (count + 1) / total), in exact decimals."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", scaled, total.cast("decimal(19,0)")) + 1


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays, by long division in thousands, which stays within 64 bits."""
    quotient, left = np.divmod(counts + 1, totals)
    for _ in range(3):
        digit, left = np.divmod(left * 1000, totals)
        quotient = quotient * 1000 + digit
    return quotient + 1


def excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def compare_pairs(terms: DataFrame, groups: list) -> DataFrame:
    """lang, source, item and value: how far each source is from each other source of its language.

    ``groups`` names every source with its total; it has as many rows as there are sources, of
    which the result lists all pairs.
    """
    known: dict[str, list] = {}
    for row in sorted(groups, key=lambda r: (r.lang, r.source)):
        known.setdefault(row.lang, []).append((row.source, row.total))

    def sums(batches):
        found = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            by_source = batch.column("by_source")
            for lang in dict.fromkeys(langs.tolist()):
                names, totals = [name for name, _ in known[lang]], np.array([total for _, total in known[lang]])
                number = {name: i for i, name in enumerate(names)}
                rows = np.flatnonzero(langs == lang)
                value = found.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                for part in np.array_split(rows, len(rows) * len(names) // (1 << 20) + 1):
                    counts = np.zeros((len(part), len(names)), np.int64)
                    for i, row in enumerate(part.tolist()):
                        for cell in by_source[row].as_py():
                            counts[i, number[cell["source"]]] = cell["n"]
                    p = shares(counts, totals)
                    for other in range(len(names)):
                        q = p[:, other:other + 1]
                        value[:, other] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, value in found.items():
            names = [name for name, _ in known[lang]]
            for i, source in enumerate(names):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array([source] * len(names)), pa.array(names), pa.array(value[i])],
                                                 ["lang", "source", "item", "value"])

    parts = terms.select("lang", "by_source").mapInArrow(sums, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How the word use of each source differs from that of its language's other sources.

    ``docs`` needs text, lang and source; nulls count as empty, other columns are ignored, and a
    repeated row counts as a further document. Terms are runs of letters and characters beyond
    ASCII, with A-Z lower-cased; those in at least ``least_docs`` documents of a language count.
    Returns lang, source, part, item, value and rank. Part 'pair' lists for each source all other
    sources of its language by chi-square distance in billionths; part 'term' the ``most_terms``
    terms that the source uses most beyond the language's share. Ties go to the smaller item.
    """
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    counts = texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source"))
    terms = terms.where(F.col("docs") >= least_docs).drop("docs").checkpoint()
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), (F.count("*") + F.sum("n")).alias("lang_total"))
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("by_source"))
    sums = uses.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = (texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", (F.coalesce("n", F.lit(0)) + F.col("terms")).alias("total"), "lang_total")).checkpoint()

    p, q = share(F.col("n"), F.col("total")), share(F.col("lang_n"), F.col("lang_total"))
    above = (uses.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "item", excess(F.col("p"), F.col("q")).alias("value")))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(compare_pairs(terms, groups.where("total IS NOT NULL").collect()), ["lang", "source", "item"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank) for part, rows in (("pair", pairs), ("term", above))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= most_terms))

"""The audit of word use against plain counting, on texts made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cinderlake.llm.source_audit import audit_sources, equal_runs, shares
from cinderlake.llm.word_arrays import LETTERS, find_words

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCALE = 10**9
ROWS = [("the cat sat, The CAT", "en", "a"), ("a cat und Österreich österreich", "en", "b"), (None, "en", None), ("cat", "en", "c"),
        ("cat cat dog-dog", "en", "a"), ("dog the " + "abcdefghij" * 40, "en", "b"), ("abcdefghij" * 40 + " abcdefghi", "en", "b"),
        ("abcdefghij" * 40 + "x the", "en", "c"), ("abcdefghij" * 40, "en", "c"), ("einzeln", None, "a"), ("12 !", "de", "a"), ("", "de", "b"),
        ("cat", "en", "c"), ("日本語 日本語", "ja", "a"), ("日本語", "ja", "b"), ("日本語 é", "ja", "a")]


def plainly(rows, least_docs, most_terms):
    uses, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]
        counts = {name: uses[lang, name] for name in names} | {None: sum((uses[lang, name] for name in names), Counter())}
        p = {name: {t: 1 + SCALE * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for name, c in counts.items()}
        for name in names:
            pairs = [(-sum((p[name][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in names - {name}]
            terms = [(-((p[name][t] - p[None][t]) ** 2 // p[None][t]), t) for t in kept if counts[name][t] and p[name][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                found |= {(lang, name, part, item, -value, i) for i, (value, item) in enumerate(items, 1)}
    return found


def test_audit_equals_plain_counting(spark):
    docs = spark.createDataFrame([(*row, "other") for row in ROWS], "text string, lang string, source string, term string").repartition(3)
    for most in (1, 200):
        found = audit_sources(docs, least_docs=2, most_terms=most).collect()
        assert set(map(tuple, found)) == plainly(ROWS, 2, most) and len(found) == len(set(found))
    assert audit_sources(docs.limit(0)).count() == 0


def test_equal_terms_stand_together():
    words = find_words(pa.array([text for text, *_ in ROWS]), LETTERS)
    order, opens = equal_runs(words)
    terms = words.texts(order).to_pylist()
    assert Counter(terms) == Counter(t.translate(LOWER) for text, *_ in ROWS for t in TERM.findall(text or ""))
    assert opens.tolist() == [i == 0 or term != terms[i - 1] for i, term in enumerate(terms)]
    assert opens.sum() == len(set(terms))


def test_shares_stay_exact_beyond_64_bits():
    counts, total = [0, 10**12, 4 * 10**15], 5 * 10**15
    assert shares(np.array(counts), np.array([total] * 3)).tolist() == [1 + SCALE * (c + 1) // total for c in counts]

"""Each quality threshold decides alone: made-up texts that lie on its bound, and just beyond it."""

from itertools import product

from cinderlake.llm.quality import judge_quality

#: 100 different words of four small letters, none of them a stop word.
WORDS = ["".join(letters) for letters in product("bcdfg", "klmnp", "rstv", "z")]

#: 100 different words of two letters.
PAIRS = ["".join(letters) for letters in product("bcdfghjklm", "npqrstvwxz")]


def with_words(changed, count):
    return " ".join([*map(changed, WORDS[:count]), *WORDS[count:]])


def lines(repeated):
    """Ten lines, of which so many repeat an earlier one."""
    own = [" ".join(WORDS[i:i + 20]) for i in range(0, 100, 20)]
    return "\n".join([*own[:9 - repeated], *["once more"] * (repeated + 1)])


CASES = {
    "words": (" ".join(WORDS[:50]), " ".join(WORDS[:49])),
    "short words": (" ".join(PAIRS), " ".join([PAIRS[0][0], *PAIRS[1:]])),
    "long words": (" ".join(w + "x" * 11 for w in WORDS), " ".join([WORDS[0] + "x" * 12, *(w + "x" * 11 for w in WORDS[1:])])),
    "symbols": (with_words(lambda w: w + "#", 20), with_words(lambda w: w + "#", 21)),
    "capitals": (with_words(str.upper, 40), with_words(str.upper, 41)),
    "repeated lines": (lines(4), lines(5)),
}
STOP_WORDS = (with_words(lambda w: "the", 3), with_words(lambda w: "the", 2))


def test_each_threshold_decides_at_its_bound(spark):
    rows = [(name, side, text, None) for name, pair in CASES.items() for side, text in enumerate(pair)]
    rows += [("stop words", side, text, "en") for side, text in enumerate(STOP_WORDS)]
    judged = judge_quality(spark.createDataFrame(rows, "name string, side int, text string, lang string")).collect()
    for row in judged:
        assert row.base_failed == (row.name == "words" and row.side == 1), (row.name, row.side)
        assert row.kept == (row.side == 0), (row.name, row.side)

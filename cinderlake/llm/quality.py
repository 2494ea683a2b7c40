"""Judge documents by a table of thresholds, compiled into one Spark projection.

All measures are built-in column expressions over the whole text, so the rules run inside the
scan's own stage, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = """the of and to in is that for it with as was on be by this are from or an
le la les de des et du un une est que qui dans en pour pas au sur avec par
der die das und den von zu mit sich ist nicht ein eine im auf
el los las que y del se por con una su para es al lo""".split()
#: Language codes, with or without a region, of texts that need stop words.
STOP_WORD_LANGUAGES = r"^(en|fr|de|es)([-_]|$)"


#: name, measure, what it is divided by, least and most allowed.
THRESHOLDS = [
    ("words", "n_words", None, 50, None),
    ("word_length", "word_chars", "n_words", 2, 15),
    ("symbols", "n_symbols", "n_words", None, 0.2),
    ("stop_words", "n_stop_words", "n_words", 0.03, None),
    ("shouting", "n_capitals", "word_chars", None, 0.4),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.4),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def letters_of(text: Column, dropped: str) -> Column:
    """Number of characters of the text that are among ``dropped``."""
    return F.length(text) - F.length(F.translate(text, dropped, ""))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more in the text.

    Windows are compared by 64-bit hashes of their words; sorting brings equal ones together.
    """
    def windows(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= window, F.sequence(F.lit(0), F.size(hashes) - window)).otherwise(
            F.array().cast("array<int>"))
        return F.sort_array(F.transform(starts, lambda i: F.struct(
            F.xxhash64(*(F.get(hashes, i + k) for k in range(window))).alias("hash"), i.alias("at"))))

    def repeated(found: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(found, i)["hash"] == x["hash"], F.lit(False))
        return F.sort_array(F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1))["at"])

    def covered(state: Column, at: Column) -> Column:
        return F.struct(at.alias("last"), (state["words"] + F.least(F.lit(window), at - state["last"])).alias("words"))

    positions = let(let(F.transform(words, lambda word: F.xxhash64(word)), windows), repeated)
    start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(positions, start, covered, lambda state: state["words"].cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """The documents with one column per measure; a null text has no words and no lines."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        stop_words = F.filter(words, lambda word: word.isin(STOP_WORDS))
        return F.struct(F.size(words).alias("n_words"), F.size(stop_words).alias("n_stop_words"),
                        repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    by_word = ["n_words", "n_stop_words", "n_repeat_words"]
    measured = docs.withColumns({"_words": let(words, of_words), "_lines": let(lines, of_lines)})
    columns = {name: F.col(f"_words.{name}") for name in by_word}
    columns |= {name: F.col(f"_lines.{name}") for name in ("n_lines", "n_dup_lines")}
    columns |= {"word_chars": F.length(F.translate(text, SPACES, "")),
                "n_symbols": letters_of(text, SYMBOLS), "n_capitals": letters_of(text, CAPITALS)}
    return measured.withColumns({name: value.cast("long") for name, value in columns.items()}).drop("_words", "_lines")


def passes(thresholds: list[tuple], has_stop_words: Column) -> Column:
    """True if every ratio of the table lies within its bounds; a ratio to zero counts as zero.

    Bounds on stop words hold only where ``has_stop_words`` is true.
    """
    verdict = F.lit(True)
    for _, name, divisor, least, most in thresholds:
        value = F.coalesce(F.try_divide(F.col(name), F.col(divisor)), F.lit(0.0)) if divisor else F.col(name)
        free = ~has_stop_words if name == "n_stop_words" else F.lit(False)
        if least is not None:
            verdict &= free | (value >= least)
        if most is not None:
            verdict &= free | (value <= most)
    return verdict


def judge_quality(docs: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """The documents with their measures, base_failed (too short or mostly repeated) and kept.

    ``docs`` needs text; columns of its own with a measure's name are replaced. Every row is
    judged alone, so repeated rows get the same verdict. Null and empty texts are not kept. Stop words
    are asked only of texts whose column ``lang`` names a language that the list of them covers.
    """
    lang = F.lower(F.col("lang").cast("string")) if "lang" in docs.columns else F.lit("")
    has_stop_words = F.coalesce(lang.rlike(STOP_WORD_LANGUAGES), F.lit(False))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(docs).withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & passes(thresholds, has_stop_words))

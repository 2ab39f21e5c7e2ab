"""Rules that drop texts unlike their language, as column expressions only.

Two histograms of each text, of its character classes and of common words,
are compared with those of all texts in its language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.tables import held

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
# Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that die der und den das zu le la les de des et el los las un y en").split()
# Characters of each class; all others, mostly small letters, are a class too.
CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()-]", r"[^\p{L}\p{Nd}\s.,;:!?'\"()-]")

# Repeated hashes up to which a text's places are found without sorting them.
FEW = 40

MIN_WORDS = 50
# Jensen-Shannon distance (0 to 1) from which a text's characters are unlike its language.
MAX_CHARACTER_DISTANCE = 0.3
# Spreads above the median of its language from which a text's common words are unlike it.
MAX_WORD_SPREADS = 3.0
# Chance alone spreads the distances this much, also where a few texts happen to agree.
LEAST_SPREAD = 0.015
# Up to this many words, chance shapes the distance of common words and falls with the root of the length.
STEADY_WORDS = 400


def _long(column: Column) -> Column:
    return column.cast("bigint")


def _places_of(hashes: Column, repeated: Column) -> Column:
    """Places, in order, of the hashes in ``repeated``.

    A long list of repeated hashes is not searched for each place. There the
    hashes are sorted with their places, so that equal ones become neighbours,
    and the work grows with n log n of the text's length.
    """
    place = lambda h, i: F.when(F.array_contains(repeated, h), i)
    few = F.array_compact(F.transform(hashes, place))
    # A place takes the low bits that the length needs, the hash the others.
    bits = F.length(F.bin(F.size(hashes)))
    top = lambda x: F.call_function("shiftright", x, bits)
    at = lambda x: (x - F.call_function("shiftleft", top(x), bits)).cast("int")
    keys = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("bigint"))))
    same = lambda k, x, i: F.coalesce((top(F.get(k, i)) == top(x)) & (
        F.get(hashes, at(F.get(k, i))) == F.get(hashes, at(x))), F.lit(False))
    many = _let(keys, lambda k: F.sort_array(F.transform(
        F.filter(k, lambda x, i: same(k, x, i - 1) | same(k, x, i + 1)), at)))
    return F.when(F.size(repeated) <= FEW, few).otherwise(many)


def with_repeated_window_words(texts: DataFrame, window: int = 3) -> DataFrame:
    """``texts`` with n_repeat_words: words of column ``words`` that are inside
    windows of ``window`` words which occur twice or more in the text."""
    hashed = texts.withColumn("_word", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.transform(
        F.slice("_word", 1, F.greatest(F.size("_word") - (window - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get("_word", i + k) for k in range(1, window))))
    hashed = hashed.withColumn("_window", windows).withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_window")) < F.size("_window"), F.sort_array("_window")))
    hashed = hashed.withColumn("_repeated", F.array_distinct(F.filter(
        "_sorted", lambda h, i: F.coalesce(h == F.get("_sorted", i - 1), F.lit(False)))))
    hashed = hashed.withColumn("_places", F.when(F.col("_sorted").isNotNull(), _places_of(F.col("_window"), F.col("_repeated"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    covered = F.aggregate("_places", start, lambda s, x: F.struct(
        (s["n"] + F.least(x - s["last"], F.lit(window))).alias("n"), x.alias("last")), lambda s: s["n"])
    return hashed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop(
        "_word", "_window", "_sorted", "_repeated", "_places")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts and histograms of every text."""
    base = docs.select("doc_id", "lang", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    counted = with_repeated_window_words(base.withColumns({
        "words": F.array_remove(F.split("text", SPACES), ""),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        # Few characters are left without small letters and white space; the classes are counted there.
        "rest": F.regexp_replace("text", r"[\p{Ll}\s]+", "")}))
    others = [F.length("rest") - F.length(F.regexp_replace("rest", f"{c}+", "")) for c in CLASSES]
    common = F.filter("words", lambda w: w.isin(COMMON_WORDS))
    hits = _let(common, lambda c: F.array(*(
        (F.size(c) - F.size(F.array_remove(c, w))).cast("double") for w in COMMON_WORDS)))
    counted = counted.withColumns({"hits": hits, "others": F.array(*(x.cast("double") for x in others))})
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    return counted.select(
        "doc_id", "lang", _long(F.size("words")).alias("n_words"),
        _long(F.length(F.array_join("words", ""))).alias("word_chars"),
        _long(F.length(F.regexp_replace("rest", SYMBOLS, ""))).alias("n_symbols"),
        _long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _long(F.col("n_repeat_words")).alias("n_repeat_words"),
        F.array_append("others", F.length("text") - total("others")).alias("characters"),
        F.array_append("hits", F.size("words") - total("hits")).alias("common_words"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return _let(total, lambda t: F.transform(counts, lambda x: F.when(t > 0, x / t).otherwise(0.0)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 for equal ones and 1 for disjoint ones."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(_shares(p), _shares(q), lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def language_references(counts: DataFrame) -> DataFrame:
    """(lang, characters, common_words): mean shares over all texts of ``MIN_WORDS`` words or more.

    Every text weighs the same, so one long text does not shape its language.
    """
    sizes = {"characters": len(CLASSES) + 1, "common_words": len(COMMON_WORDS) + 1}
    shares = counts.where(F.col("n_words") >= MIN_WORDS).select("lang", *(_shares(F.col(c)).alias(c) for c in sizes))
    return shares.groupBy("lang").agg(*(
        F.array(*(F.avg(F.get(c, F.lit(i))) for i in range(n))).alias(f"{c}_reference") for c, n in sizes.items()))


def word_limits(measured: DataFrame, max_spreads: float = MAX_WORD_SPREADS) -> DataFrame:
    """(lang, word_limit): the median of word_excess over all texts of
    ``MIN_WORDS`` words or more, and ``max_spreads`` times their spread above it.

    The spread is the median deviation from the median, scaled to the standard
    deviation of normal values, so that outliers do not widen it. Texts are
    counted by rounded excess first, which leaves some thousand rows a language.
    """
    counted = (measured.where(F.col("n_words") >= MIN_WORDS).groupBy("lang", F.round("word_excess", 3).alias("excess"))
               .agg(F.count("*").alias("n")))
    middle = F.percentile("excess", F.lit(0.5), F.col("n")).over(Window.partitionBy("lang"))
    spread = 1.4826 * F.percentile(F.abs(F.col("excess") - F.col("middle")), F.lit(0.5), F.col("n"))
    return counted.withColumn("middle", middle).groupBy("lang").agg(
        (F.first("middle") + max_spreads * F.greatest(spread, F.lit(LEAST_SPREAD))).alias("word_limit"))


def check_divergence(docs: DataFrame, max_character_distance: float = MAX_CHARACTER_DISTANCE,
                     max_word_spreads: float = MAX_WORD_SPREADS) -> DataFrame:
    """One row per document: its counts, both distances, base_failed and kept.

    ``base_failed`` marks texts under ``MIN_WORDS`` words, and those with over
    half their words in repeated three-word windows. Others are kept if both
    histograms are near enough to those of their language. Most words of any
    text are not common ones, so even a text without them is not far away; the
    limit therefore follows the distances within each language. The length guard
    comes first: a shorter text has too few characters and words to compare.
    Null texts count as empty. A null lang is a language of its own.
    """
    counts = held(text_counts(docs), "text-counts")
    references = language_references(counts).withColumnRenamed("lang", "_lang")
    joined = counts.join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    measured = joined.withColumns({
        "character_distance": distance(F.col("characters"), F.col("characters_reference")),
        "word_distance": distance(F.col("common_words"), F.col("common_words_reference"))})
    measured = measured.withColumn(
        "word_excess", F.col("word_distance") * F.sqrt(F.least(F.col("n_words"), F.lit(STEADY_WORDS)) / STEADY_WORDS))
    limits = word_limits(measured, max_word_spreads).withColumnRenamed("lang", "_limit_lang")
    measured = measured.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("_limit_lang")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.col("character_distance") <= max_character_distance) & (F.col("word_excess") <= F.col("word_limit"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.coalesce(near, F.lit(True))).alias("kept"), "character_distance", "word_distance")

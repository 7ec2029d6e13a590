"""Quality rules: does a document look like prose of its language?

Two length and repetition rules reject outright. The rest compares the
document's histogram of character classes, and that of its language's
commonest words, with the language's own histograms over the whole corpus,
by Jensen-Shannon distance. Everything is a column expression or a grouped
sum of a few numbers per language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import SPACES, saved, words

#: Very common function words by language code.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se"],
}

#: Character classes by name, taken from the text one after the other; what
#: is left at the end is the last class of the histogram.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "spaces": SPACES,
    "points": r"[.,;:?'\"()-]",
    "upper": r"\p{Lu}",
    "symbols": r"[#*$%&|<>]",
    "digits": r"\d",
}


def repeated_window_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    ``hashes`` holds the 64-bit hash of each window in order. Sorting
    (hash, place) pairs puts equal windows side by side; the places of
    repeated ones, sorted again, cover three words each less their overlap.
    """
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(sorted_pairs: Column) -> Column:
        near = lambda j: F.get(sorted_pairs, j)["h"]
        repeated = F.filter(sorted_pairs, lambda x, j: near(j - 1).eqNullSafe(x["h"]) | near(j + 1).eqNullSafe(x["h"]))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    # A one-element array binds the sorted pairs to a name, so they are sorted once.
    found = F.flatten(F.transform(F.array(pairs), places))
    covered = F.aggregate(
        found,
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(covered)


def text_statistics(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row of counts per document: doc_id, language, the counts the rules
    use and the two histograms. A null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    x = docs.select("doc_id", F.col(lang).alias("lang"), body.alias("_text"), words(F.col(text)).alias("_words"))
    x = x.withColumns({"_rest": F.col("_text"), "n_chars": F.length("_text")})
    for name, pattern in CHARACTER_CLASSES.items():
        x = x.withColumn("_less", F.regexp_replace("_rest", f"{pattern}+", ""))
        x = x.withColumn(f"_n_{name}", F.length("_rest") - F.length("_less")).withColumn("_rest", F.col("_less"))
    n = F.size("_words")
    windows = F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0)
    x = x.select("*", windows.alias("_windows"), lines.alias("_lines"))
    listed = F.lit(None).cast("array<string>")
    for code, common in COMMON_WORDS.items():
        listed = F.when(F.col("lang") == code, F.array(*map(F.lit, common))).otherwise(listed)
    uses = F.transform(listed, lambda w: (F.size("_words") - F.size(F.array_remove("_words", w))).cast("double"))
    return x.select(
        "doc_id",
        "lang",
        n.cast("bigint").alias("n_words"),
        (F.col("n_chars") - F.col("_n_spaces")).cast("bigint").alias("word_chars"),
        F.col("_n_symbols").cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("_windows")).alias("n_repeat_words"),
        F.col("n_chars").cast("double").alias("n_chars"),
        F.array(*[F.col(f"_n_{name}").cast("double") for name in CHARACTER_CLASSES]).alias("classes"),
        uses.alias("common"),
    )


def _with_rest(counts: Column, total: Column) -> Column:
    """A histogram of shares: the counts and what they leave of the total."""
    listed = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(F.concat(counts, F.array(total - listed)), lambda x: x / total)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: the square root
    of the divergence in bits, 0 for equal ones and 1 for disjoint ones."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)))


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_class_distance: float = 0.28,
    max_word_distance: float = 0.1,
    word_noise: float = 1.2,
    min_compared_words: int = 50,
) -> DataFrame:
    """Judge every document; returns one row each: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    class_distance and word_distance.

    A document fails outright with fewer than ``min_words`` words, or when
    more than ``max_repeat_share`` of its words lie in repeated three-word
    windows. It is also dropped when a histogram is further from its
    language's than the limit. A few words make an uneven histogram by chance,
    so the limit on the word distance is ``max_word_distance`` plus
    ``word_noise`` over the square root of the number of words, and fewer than
    ``min_compared_words`` words are not compared at all. A document
    without a language is compared with the other ones without; a language
    without listed common words is judged by its characters alone. Null and
    empty texts have no words, so they fail.
    """
    stats = saved(text_statistics(docs), "text-statistics")
    k, c = len(CHARACTER_CLASSES), max(map(len, COMMON_WORDS.values()))
    sums = [F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(k)]
    sums += [F.sum(F.get("common", F.lit(i))).alias(f"w{i}") for i in range(c)]
    by_lang = stats.groupBy("lang").agg(*sums, F.sum("n_chars").alias("chars"), F.sum("n_words").alias("all_words"))
    reference = by_lang.select(
        F.col("lang").alias("_lang"),
        F.when(F.col("chars") > 0, _with_rest(F.array(*[f"c{i}" for i in range(k)]), F.col("chars"))).alias("_classes"),
        F.when(F.col("w0").isNotNull() & (F.col("all_words") > 0), _with_rest(F.array(*[f"w{i}" for i in range(c)]), F.col("all_words"))).alias("_common"),
    )
    joined = stats.join(reference, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    enough = F.col("n_words") >= min_compared_words
    class_distance = F.when(enough, jensen_shannon(_with_rest(F.col("classes"), F.col("n_chars")), F.col("_classes")))
    word_distance = F.when(
        enough & F.col("common").isNotNull(), jensen_shannon(_with_rest(F.col("common"), F.col("n_words")), F.col("_common"))
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    judged = joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), class_distance.alias("class_distance"), word_distance.alias("word_distance"),
    )
    word_limit = max_word_distance + word_noise / F.sqrt("n_words")
    near = F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True)) & F.coalesce(
        F.col("word_distance") <= word_limit, F.lit(True)
    )
    return judged.select(
        *judged.columns[:7], (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance"
    )

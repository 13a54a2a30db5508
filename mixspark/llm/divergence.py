"""Quality rules: how far a text's make-up lies from that of its language.

Every language has two reference histograms, taken over all its documents: kinds
of characters, and its most common short words. A document is compared with
both by the Jensen-Shannon distance. Short texts have noisy histograms, so each
comparison needs a minimum length: for words, one at which a usual text of the
language has several of the common ones. A language that hardly uses short words
is judged by its characters alone. Plain counts of repetition and symbols come
with it. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixspark.functions.joins import collect_small
from mixspark.llm.common import SPACE, stored

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
# Kinds of characters; every other character counts as one more kind.
KINDS = (
    "abcdefghijklmnopqrstuvwxyz", WHITE, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:", "0123456789", "!?'\"()-",
)
SPACE_KIND = 1
COMMON_WORDS = 16
COMMON_LENGTH = 4  # longest common word counted
MIN_CHARS = 400
MIN_WORDS = 50
MIN_COMMON = 5  # common words that a usual text of the same length has, at least
MAX_LANGUAGES = 10_000
CHAR_LIMIT = 0.25
WORD_LIMIT = 0.72


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The words of a text, as an array."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of three words found twice or more."""
    last = F.size(words) - 3
    runs = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(let(ordered, lambda s: let(twice(s), length)))

    def twice(s: Column) -> Column:
        near = lambda x, i, step: F.coalesce(F.get(s, i + step)["h"] == x["h"], F.lit(False))
        found = F.filter(s, lambda x, i: F.when(i > 0, near(x, i, -1)).otherwise(F.lit(False)) | near(x, i, 1))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def length(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda n, x: n + x)

    return F.when(last < 1, F.lit(0)).otherwise(let(runs, covered))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of counts; null if one has none."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    pairs = lambda n, m: F.zip_with(p, q, lambda x, y: F.struct((x / n).alias("x"), (y / m).alias("y")))
    each = lambda d: part(d["x"], (d["x"] + d["y"]) / 2) / 2 + part(d["y"], (d["x"] + d["y"]) / 2) / 2
    distance = let(total(p), lambda n: let(total(q), lambda m: F.when(
        (n > 0) & (m > 0), F.sqrt(F.greatest(F.lit(0.0), F.aggregate(pairs(n, m), F.lit(0.0), lambda s, d: s + each(d))))
    )))
    return distance


def character_kinds(text: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Number of characters of each kind and of all others; each kind is taken out before the next is counted."""
    if not kinds:
        return F.array(F.length(text).cast("double"))
    taken = lambda rest: F.array((F.length(text) - F.length(rest)).cast("double"))
    return let(F.translate(text, kinds[0], ""), lambda rest: F.concat(taken(rest), character_kinds(rest, kinds[1:])))


def word_counts(short: Column, common: Column) -> Column:
    """How often each of the `common` words stands in `short`, words with two spaces between them and one around."""
    count = lambda w: (F.length(short) - F.length(F.replace(short, F.concat(F.lit(" "), w, F.lit(" "))))) / (F.length(w) + 2)
    return F.transform(common, count)


def language_references(made: DataFrame) -> DataFrame:
    """The histograms of each language, summed over its documents (language, n, kinds, short).

    language, kinds, common, counts, and common_share: the part of all words that the common ones make up.
    """
    n = len(KINDS) + 1
    total = made.groupBy("language").agg(F.array(*[F.sum(F.get("kinds", F.lit(i))) for i in range(n)]).alias("kinds"), F.sum("n").alias("n_words"))
    words = made.select("language", F.explode(F.split(F.btrim("short"), "  ")).alias("word")).where("word <> ''")
    words = words.groupBy("language", "word").agg(F.count("*").cast("double").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "word"))
    top = words.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).groupBy("language")
    top = top.agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))  # COMMON_WORDS at most
    return total.join(top, "language", "left").select(
        "language", "kinds", F.coalesce("top.word", F.array().cast("array<string>")).alias("common"),
        F.coalesce("top.n", F.array().cast("array<double>")).alias("counts"),
        F.coalesce(F.aggregate("top.n", F.lit(0.0), lambda s, x: s + x) / F.nullif("n_words", F.lit(0)), F.lit(0.0)).alias("common_share"),
    )


def make_up(docs: DataFrame) -> DataFrame:
    """Counts of each document (doc_id, lang, text), its kinds of characters and its short words: one scan of the texts."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    short = lambda w: F.array_join(F.filter(w, lambda x: F.length(x) <= COMMON_LENGTH), "  ")
    words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("again"),
        F.lower(F.concat(F.lit(" "), short(w), F.lit(" "))).alias("short"),
    ))
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("language"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.select(
        "doc_id", "language", F.length(text).cast("long").alias("n_chars"), words.alias("w"), character_kinds(text).alias("kinds"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
    ).select("*", "w.*").drop("w")


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, lang, text) with counts, distances and the verdict `kept`.

    A null text has no words, and a null language is a language of its own.
    Texts under MIN_WORDS words, or with more than half of their words in
    repeated runs of three, fail the plain rules (base_failed) and are not kept.
    A distance is null where a text is too short for the comparison.
    """
    made = stored(make_up(docs), "make-up")
    found = collect_small(language_references(made), MAX_LANGUAGES, "languages")
    types = "language string, usual_kinds array<double>, common array<string>, counts array<double>, common_share double"
    references = F.broadcast(docs.sparkSession.createDataFrame(found, types))  # at most MAX_LANGUAGES rows
    n, again = F.col("n"), F.col("again")
    failed = (n < MIN_WORDS) | (100 * again > 50 * n)
    char_distance = F.when(F.col("n_chars") >= MIN_CHARS, js_distance(F.col("kinds"), F.col("usual_kinds")))
    # A text without any common word has no histogram of them, which is as far as can be.
    word_distance = F.coalesce(js_distance(word_counts(F.col("short"), F.col("common")), F.col("counts")), F.lit(1.0))
    judged = made.join(references, "language", "left").select(
        "doc_id", n.alias("n_words"), (F.col("n_chars") - F.get("kinds", F.lit(SPACE_KIND)).cast("long")).alias("word_chars"),
        "n_symbols", "n_dup_lines", again.alias("n_repeat_words"), failed.alias("base_failed"),
        char_distance.alias("char_distance"), F.when((n >= MIN_WORDS) & (n * F.col("common_share") >= MIN_COMMON), word_distance).alias("word_distance"),
    )
    near = (F.coalesce("char_distance", F.lit(0.0)) <= CHAR_LIMIT) & (F.coalesce("word_distance", F.lit(0.0)) <= WORD_LIMIT)
    return judged.select(*judged.columns[:7], (~F.col("base_failed") & near).alias("kept"), "char_distance", "word_distance")

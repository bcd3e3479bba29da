"""Judge documents by how far their characters and common words diverge from their language's.

For each language the corpus itself gives two references: the shares of character classes
and of common words, as the median over the documents that pass the base rules. A document fails
if the Jensen-Shannon distance of its own histogram from either is too large. Texts too
short for a histogram to mean anything are held to the base rules only.

Everything runs as built-in expressions over whole texts; one small row of counts per
document is all that is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.workspace import materialize, new_work_dir

SPACE = " \t\n\x0b\x0c\r"
#: Character classes as regular expressions; what is in none of them is a class too.
CHARACTER_CLASSES = {
    "lower": "[a-z]+",
    "upper": "[A-Z]+",
    "digit": "[0-9]+",
    "stop": "[.,;:!?'\"()-]+",
    "symbol": "[#*$%&|<>=+/\\\\@^_~{}\\[\\]`]+",
}
SYMBOLS = "#*$%&|<>"
#: Frequent words of English, German, French and Spanish. Words of all four are counted in every text.
COMMON_WORDS = (
    *("the", "of", "and", "to", "in", "is", "that"),
    *("der", "die", "und", "das", "den", "von", "zu"),
    *("le", "la", "les", "et", "des", "est", "une"),
    *("el", "los", "de", "y", "en", "las", "por"),
)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The parts between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACE, " " * len(SPACE)), " "), "")


def repeated_window_words(words: Column, window: int) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more, all occurrences counted.

    Windows are sorted with their places, so equal ones become neighbours.
    """

    def equal_neighbour(ordered: Column) -> Callable[[Column, Column], Column]:
        near = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return lambda x, k: near(x, k - 1) | near(x, k + 1)

    def covered(starts: Column) -> Column:
        # Each start covers ``window`` words, less those that the next start covers.
        steps = F.transform(starts, lambda i, k: F.least(F.coalesce(F.get(starts, k + 1) - i, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = once(ordered, lambda o: F.sort_array(F.transform(F.filter(o, equal_neighbour(o)), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), once(starts, covered)).otherwise(0)

    places = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window))))
    return F.when(F.size(words) >= window, once(hashes, count)).otherwise(0)


def shares(counts: Column) -> Column:
    """An array of counts as shares of their sum; all zero without any."""

    def of_total(c: Column) -> Column:
        total = F.aggregate(c, F.lit(0.0), lambda a, b: a + b)
        return once(total, lambda t: F.transform(c, lambda x: F.when(t > 0, x / t).otherwise(0.0)))

    return once(counts, of_total)


def word_measures(text: Column) -> Column:
    """n_words, n_repeat_words, and the shares of each common word and of the rest, as a struct."""

    def common(words: Column) -> Column:
        found = F.filter(words, lambda w: w.isin(*COMMON_WORDS, *(w.capitalize() for w in COMMON_WORDS)))

        def each(joined: Column) -> Column:
            size = F.octet_length(joined)
            sizes = [(size - F.octet_length(F.replace(joined, F.lit(f"|{w}|"), F.lit("")))) / (len(w) + 2) for w in COMMON_WORDS]
            return F.array(*sizes, F.size(words).cast("double") - sum(sizes[1:], sizes[0]))

        return once(F.lower(F.concat(F.lit("|"), F.array_join(found, "||"), F.lit("|"))), each)

    def measure(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            repeated_window_words(words, 3).cast("bigint").alias("n_repeat_words"),
            shares(common(words)).alias("common"),
        )

    return once(words_of(text), measure)


def character_measures(text: Column) -> Column:
    """word_chars, n_symbols, and the share of each class among the characters that aren't white space, as a struct."""

    def measure(rest: Column, patterns: list[str], sizes: list[Column], symbols: Column | None) -> Column:
        # Each class is taken out of what the classes before it left, which soon is little.
        sizes = [*sizes, F.length(rest).cast("double")]
        if len(patterns) == len(CHARACTER_CLASSES) - 2:  # letters are gone, symbols are still there
            symbols = F.length(rest) - F.length(F.translate(rest, SYMBOLS, ""))
        if patterns:
            return once(F.regexp_replace(rest, patterns[0], ""), lambda t: measure(t, patterns[1:], sizes, symbols))
        return F.struct(
            sizes[0].cast("bigint").alias("word_chars"),
            symbols.cast("bigint").alias("n_symbols"),
            shares(F.array(*(a - b for a, b in pairwise(sizes)), sizes[-1])).alias("characters"),
        )

    return once(F.translate(text, SPACE, ""), lambda t: measure(t, list(CHARACTER_CLASSES.values()), [], None))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    return once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two share arrays: 0 for equal ones, 1 for disjoint ones."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def typical_shares(column: str, size: int) -> Column:
    """The median of each bin of a share array over a group, which a minority of junk doesn't move."""
    return F.array(*(F.percentile_approx(F.col(column)[i], 0.5, 1000) for i in range(size)))


def judge_quality(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    most_character_distance: float = 0.2,
    most_word_distance: float = 0.45,
    fewest_words: int = 50,
) -> DataFrame:
    """Counts and verdict for each document.

    Returns per row: doc_id; n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; base_failed
    (fewer than ``fewest_words`` words, or more than half of them in repeated windows of three);
    character_distance and word_distance (from the references of the language; null where no
    document of it passes the base rules); and kept. A null language is a language of its own. Null texts count as
    empty and fail; repeated rows come back repeated.
    """
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    made = rows.select(
        "doc_id",
        "lang",
        word_measures(F.col("text")).alias("words"),
        character_measures(F.col("text")).alias("chars"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
    )
    made = materialize(made, new_work_dir(docs.sparkSession, "quality")).select("doc_id", "lang", "words.*", "chars.*", "n_dup_lines")
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = made.withColumn("base_failed", failed)

    references = measured.where("not base_failed").groupBy("lang").agg(
        typical_shares("characters", len(CHARACTER_CLASSES) + 1).alias("usual_characters"),
        typical_shares("common", len(COMMON_WORDS) + 1).alias("usual_common"),
    )
    # One small row per language: written out, its size is known, and Spark broadcasts it if that is small enough.
    references = materialize(references, new_work_dir(docs.sparkSession, "references"))
    compared = measured.join(references, "lang", "left").withColumns(
        {
            "character_distance": divergence(F.col("characters"), F.col("usual_characters")),
            "word_distance": divergence(F.col("common"), F.col("usual_common")),
        }
    )
    near = (F.col("character_distance") <= most_character_distance) & (F.col("word_distance") <= most_word_distance)
    return compared.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "base_failed",
        (~F.col("base_failed") & near).alias("kept"),
        "character_distance",
        "word_distance",
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for all documents."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))

"""Fingerprints of weighted word sets, by consistent weighted sampling.

A text's terms are its lower-cased words, each weighted by how often it occurs. For every
sample, each term draws two gamma values and a uniform one from its hash alone, and the
term whose draw comes first at its weight is the sample. Two texts agree in a sample with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger.

All of it is built-in functions. Words are counted inside their row, and the smallest draws
are aggregated in the task that reads the text, so one short row per text is shuffled and copies of
a text merge on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
DIGITS = 4
"""Hexadecimal digits that a fingerprint keeps of each sample."""


def bound_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed a single time, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def term_weights(text: Column) -> Column:
    """An array of (term, weight): the 64-bit hash of each distinct word and its number of occurrences."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))

    def counted(h: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(h) - 1)
        firsts = F.filter(places, lambda i: (i == 0) | (h[i] != F.get(h, i - 1)))

        def runs(at: Column) -> Column:
            after = lambda k: F.coalesce(F.get(at, k + 1), F.size(h))
            return F.transform(at, lambda i, k: F.struct(h[i].alias("term"), (after(k) - i).alias("weight")))

        return F.when(F.size(h) > 0, bound_once(firsts, runs))

    return bound_once(hashes, counted)


def draw(term: Column, log_weight: Column, sample: int) -> Column:
    """A term's draw for one sample as a whole number: its time in the upper bits, its identity in the lower 31.

    With r and c from Gamma(2, 1), b uniform and t = floor(ln w / r + b), the time is c exp(-r (t - b + 1)) and the
    identity (term, t). The smallest draw of a text is its sample. Only the order of times counts, so their logarithm serves.
    """
    first = F.xxhash64(term, F.lit(sample))
    second = F.xxhash64(first)

    def bits(value: Column, shift: int, width: int) -> Column:
        return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))

    def gamma(value: Column, width: int) -> Column:
        """A Gamma(2, 1) value from two uniform ones, each of ``width`` bits."""
        return -F.log((bits(value, 0, width) + 0.5) * (bits(value, width, width) + 0.5) * F.lit(2.0 ** (-2 * width)))

    r, c, b = gamma(first, 21), gamma(second, 32), bits(first, 42, 22) * F.lit(2.0**-22)
    t = F.floor(log_weight / r + b)
    log_time = F.log(c) - r * (t - b + 1)
    return F.shiftleft(((log_time + 100) * (1 << 25)).cast("bigint"), 31).bitwiseOR(bits(F.xxhash64(first, t), 0, 31))


def text_fingerprints(
    rows: DataFrame, *, text: str = "text", keep: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """The ``fingerprint`` of every text, beside the columns ``keep``: hexadecimal, four digits for each sample.

    Rows that agree in those columns and in their text give one row. Equal texts have equal fingerprints, as have
    texts with the same words in any order. A null, empty or blank text has an empty fingerprint.
    Texts of any length are read whole. Other columns, whatever their names, are not read.
    """
    kept = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)]
    whole = F.xxhash64(F.col(f"`{text}`")).alias("same_text")
    terms = rows.select(*kept, whole, F.explode_outer(term_weights(F.col(f"`{text}`"))).alias("t"))
    weighted = terms.select("*", F.col("t.term").alias("term"), F.log("t.weight").alias("log_weight"))
    drawn = [F.min(draw(F.col("term"), F.col("log_weight"), i)).alias(f"draw_{i}") for i in range(samples)]
    grouped = weighted.groupBy(*[f"kept_{i}" for i in range(len(keep))], "same_text").agg(*drawn)
    low = F.lit((1 << 4 * DIGITS) - 1).cast("bigint")
    written = F.transform(
        F.array_compact(F.array(*[f"draw_{i}" for i in range(samples)])),
        lambda d: F.lpad(F.lower(F.hex(d.bitwiseAND(low))), DIGITS, "0"),
    )
    return grouped.select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], F.concat_ws("", written).alias("fingerprint")
    )


def likeness(one: Column, other: Column) -> Column:
    """The share of samples in which two fingerprints agree, an estimate of the generalised Jaccard similarity.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    same = lambda i: F.substr(one, i, F.lit(DIGITS)) == F.substr(other, i, F.lit(DIGITS))
    starts = F.sequence(F.lit(1), F.length(one), F.lit(DIGITS))
    share = F.size(F.filter(starts, same)) / (F.length(one) / DIGITS)
    return F.when(one == other, 1.0).when(F.length(one) != F.length(other), 0.0).otherwise(share)

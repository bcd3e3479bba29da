"""Find secrets such as keys, tokens and passwords, and tell them from strings that only look alike.

Every long string with a digit in it is a candidate, and so is whatever is assigned to a word such as
password, however short or plain. A random forest judges it by its length, its
changes between kinds of characters, how much of it dictionary words cover, whether it is part of a path, and
the words around and in it. It is trained on findings that people have labelled; where a team has none,
``labelled_by_format`` takes those findings of the corpus whose format decides.

All work on texts is done by built-in expressions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.finding_labels import reviewed_finding_labels
from ordersync.workspace import materialize, new_work_dir

#: Strings of 12 characters or more, at least one a digit, that don't continue on the left.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+={0,2}"
AROUND = 60
#: The neighbouring words that the forest sees: so many before and after a value.
WORDS_BEFORE, WORDS_AFTER = 5, 3
VOCABULARY = 500

#: Words that stand near secrets, and near identifiers that are none.
SECRET_WORDS = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|bearer|authorization)"
PLAIN_WORDS = r"(?i)(?:commit|sha-?\d+|md5|checksum|digest|hash|uuid|guid|revision|order|invoice|phone|tel|isbn|version)"
#: An assignment to a secret word, and one with its value: quoted, or up to a space, quote or closing punctuation.
ASSIGNS = SECRET_WORDS + r"(?:[_-]?key)?[\"']?\s*[=:]{1,3}+>?+"
LEAD = ASSIGNS + r"(?:\s*(?=[\"'])|[ \t]*)(?:(?:bearer|basic)[ \t]+)?[\"']?"
ASSIGNED = LEAD + r"""(?:(?<=")[^"\n]+(?:(?<=\\)"[^"\n]*){0,50}(?=")|(?<=')[^'\n]+(?:(?<=\\)'[^'\n]*){0,50}(?=')|[^\s"']*[^\s"'.,;)\]}>])"""
#: Values that hardly occur by chance: six characters or more, not just a word.
DISTINCTIVE = r"^(?=.*(?:[^A-Za-z\s]|[a-z][A-Z])).{6,}$"
#: Parts of placeholders, names and paths.
DICTIONARY = (
    *("admin", "api", "build", "cache", "change", "client", "config", "data", "default", "demo", "dummy", "example"),
    *("file", "home", "image", "index", "key", "local", "model", "name", "number", "page", "pass", "placeholder"),
    *("public", "release", "sample", "secret", "server", "static", "test", "token", "user", "value", "version", "your"),
)

#: Formats that services issue their keys in.
ISSUED_KEY = r"^(?:A(?:KI|SI)A[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
#: Numbers, UUIDs and dated or numbered names.
PLAIN_FORMAT = r"^(?:[0-9+/_-]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[A-Za-z]+(?:[/_-][A-Za-z]+)*[/_-]?[0-9]{1,4})$"

FEATURES = {
    "length": F.length,
    "changes": lambda v: F.regexp_count(v, F.lit(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])")) / F.length(v),
    "digits": lambda v: F.regexp_count(v, F.lit("[0-9]")) / F.length(v),
    "distinct": lambda v: F.size(F.array_distinct(F.split(v, ""))) / F.least(F.length(v), F.lit(36)),
    "dictionary": lambda v: 1 - F.length(F.regexp_replace(F.lower(v), "|".join(DICTIONARY), "")) / F.length(v),
    "separators": lambda v: F.regexp_count(v, F.lit("[/_-]")) / F.length(v),
}
CONTEXT_FEATURES = {
    "in_path": lambda before, after: before.rlike(r"[/\\.]$") | after.rlike(r"^[/\\]|^\.[a-z]"),
    "assigned": lambda before, after: before.rlike(r"[=:]\s*[\"']?$"),
    "quoted": lambda before, after: before.rlike("[\"']$") & after.rlike("^[\"']"),
    "near_secret_word": lambda before, after: before.rlike(SECRET_WORDS),
    "near_plain_word": lambda before, after: before.rlike(PLAIN_WORDS),
}


def candidates_in(text: Column) -> Column:
    """The distinct candidates of a text: each value, and the assignment that leads to it if only that makes it one."""

    def assigned(match: Column) -> Column:
        lead = F.regexp_extract(match, f"^{LEAD}", 0)
        return F.struct(lead.alias("lead"), F.substring(match, F.length(lead) + 1, F.length(match)).alias("value"))

    long = F.when(text.rlike("[0-9]"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).otherwise(F.array().cast("array<string>"))
    long = F.transform(long, lambda v: F.struct(F.lit("").alias("lead"), v.alias("value")))
    others = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(0)), assigned)
    others = F.filter(others, lambda c: (c["value"] != "") & ~c["value"].rlike(f"^{CANDIDATE}$"))
    return F.array_distinct(F.concat(long, others))


def secret_candidates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The distinct candidates of each document.

    Returns doc_id, value, start (characters before its first occurrence), before and after (the text
    on either side) and the features. Null and empty texts have none; repeated rows give repeated ones.
    """
    whole = F.col("text")

    def place(candidate: Column) -> Column:
        lead, value = candidate["lead"], candidate["value"]
        at = F.position(F.concat(lead, value), whole) + F.length(lead)
        first = F.greatest(at - AROUND, F.lit(1))
        return F.struct(
            value.alias("value"),
            (at - 1).cast("bigint").alias("start"),
            F.substring(whole, first, at - first).alias("before"),
            F.substring(whole, at + F.length(value), F.lit(AROUND)).alias("after"),
        )

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = rows.select("doc_id", F.explode(F.transform(candidates_in(whole), place)).alias("found")).select("doc_id", "found.*")
    return with_features(found)


def words_near(value: Column, before: Column, after: Column) -> Column:
    """The words before, in and after a value, lower-cased and marked by their place; names are split into words."""
    words = lambda text, place: F.transform(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]{2,}"), F.lit(0)), lambda w: F.concat(F.lit(place), w)
    )
    last = F.reverse(F.slice(F.reverse(words(before, "<")), 1, WORDS_BEFORE))
    # The empty word is always there, so no vocabulary is empty.
    return F.concat(F.array(F.lit("")), last, words(value, "="), F.slice(words(after, ">"), 1, WORDS_AFTER))


def with_features(findings: DataFrame) -> DataFrame:
    """Findings (value, before, after) with what the forest judges them by."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    own = {n: f(value).cast("double") for n, f in FEATURES.items()}
    near = {n: f(before, after).cast("double") for n, f in CONTEXT_FEATURES.items()}
    return findings.withColumns(own | near | {"words": words_near(value, before, after)})


def labelled_by_people(labels: DataFrame) -> DataFrame:
    """Reviewed findings (text_before, value, text_after, is_secret) as labelled candidates; those without a value are left out."""
    before, after = F.coalesce("text_before", F.lit("")), F.coalesce("text_after", F.lit(""))
    findings = labels.where("value <> '' AND is_secret IS NOT NULL").select(
        "value", F.right(before, F.lit(AROUND)).alias("before"), F.left(after, F.lit(AROUND)).alias("after"),
        F.col("is_secret").cast("double").alias("label"),
    )
    return with_features(findings)


def label_by_format() -> Column:
    """1.0 for candidates that format or assignment shows to be secrets, 0.0 for others, null if neither decides.

    Plain words, names and numbers are secrets if a secret word has them in quotes; without quotes they are undecided.
    """
    value, before = F.col("value"), F.col("before")
    given = before.rlike(ASSIGNS + r"\s*(?:(?:bearer|basic)\s+)?[\"']?$")
    plain = value.rlike(PLAIN_FORMAT)
    sure = before.rlike("[\"']$") | ~(plain | value.rlike("^[A-Za-z]+$"))
    return F.when(value.rlike(ISSUED_KEY) | (given & sure), 1.0).when(plain & ~given, 0.0)


def labelled_by_format(candidates: DataFrame) -> DataFrame:
    """The candidates whose format or assignment decides, with label 1.0 for secrets and 0.0 for others."""
    return candidates.withColumn("label", label_by_format()).where("label is not null")


def train_secret_forest(labelled: DataFrame, *, sample_per_label: int = 10_000, trees: int = 40, depth: int = 12) -> PipelineModel | None:
    """A random forest over candidates with a label (1.0 or 0.0); None unless both labels occur.

    It is fitted to at most ``sample_per_label`` candidates of each label, chosen by a hash.
    """
    names = [*FEATURES, *CONTEXT_FEATURES]
    rows = labelled.select("value", "label", "words", *names)
    parts = [rows.where(F.col("label") == k).orderBy(F.xxhash64("value"), *names).limit(sample_per_label) for k in (0.0, 1.0)]
    sample = materialize(parts[0].unionByName(parts[1]), new_work_dir(labelled.sparkSession, "findings"))
    if sample.select("label").distinct().count() < 2:
        return None
    words = CountVectorizer(inputCol="words", outputCol="known_words", vocabSize=VOCABULARY, minDF=5, binary=True)
    features = VectorAssembler(inputCols=[*names, "known_words"], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.2", seed=7, probabilityCol="chances")
    return Pipeline(stages=[words, features, forest]).fit(sample)


def judge_candidates(candidates: DataFrame, forest: PipelineModel | None, *, lowest: float = 0.5) -> DataFrame:
    """The candidates with their probability of being a secret, and whether it is at least ``lowest``.

    Without a forest the format decides, and a candidate that it doesn't decide gets 0.5.
    """
    if forest:
        judged = forest.transform(candidates).withColumn("probability", vector_to_array("chances")[1])
    else:
        judged = candidates.withColumn("probability", F.coalesce(label_by_format(), F.lit(0.5)))
    return judged.select("doc_id", "start", "value", "probability", (F.col("probability") >= lowest).alias("secret"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate of the documents with its verdict: doc_id, start, value, probability and secret.

    ``labelled`` has candidates (see ``secret_candidates``) with a label; by default those of ``docs`` that
    their format decides.
    """
    candidates = secret_candidates(docs, doc_id=doc_id, text=text)
    candidates = materialize(candidates, new_work_dir(docs.sparkSession, "candidates"))
    forest = train_secret_forest(labelled_by_format(candidates) if labelled is None else labelled)
    return judge_candidates(candidates, forest)


def without_secrets(docs: DataFrame, labelled: DataFrame | None = None, *, mask: str = "[secret]", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in their texts replaced by ``mask``; n_chars, where there is one, follows.

    Documents without a candidate pass straight through; only the others are joined with their secrets.
    Rows without an id are matched with each other. Short or plain values, which can occur by chance, are
    masked only where they are assigned.
    """
    found = find_secrets(docs, labelled, doc_id=doc_id, text=text).where("secret")
    secrets = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(F.length("value"), "value")), asc=False).alias("found_values"))
    suspect = F.coalesce(F.size(candidates_in(F.col(f"`{text}`"))) > 0, F.lit(False))
    rows = docs.where(suspect).join(secrets.withColumnRenamed("doc_id", "found_id"), docs[doc_id].eqNullSafe(F.col("found_id")), "left")

    def masked_in(whole: Column, found_value: Column) -> Column:
        value = found_value["value"]
        literal = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        place = F.concat(F.lit(f"({LEAD})"), literal, F.lit("(?![A-Za-z0-9])"))
        new = "$1" + mask.replace("\\", r"\\").replace("$", r"\$")
        return F.when(value.rlike(DISTINCTIVE), F.replace(whole, value, F.lit(mask))).otherwise(F.regexp_replace(whole, place, F.lit(new)))

    masked = F.aggregate("found_values", F.col(f"`{text}`"), masked_in)
    changed = rows.withColumn(text, F.coalesce(masked, F.col(f"`{text}`")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return docs.where(~suspect).unionByName(changed.select(docs.columns))


def reviewed_findings(spark: SparkSession, tables: str) -> DataFrame | None:
    """The labelled findings of a folder of tables, or None where nobody has reviewed any."""
    try:
        return labelled_by_people(reviewed_finding_labels(spark, tables))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every string of all documents that looks like a secret, with the SHA-256 of it in place of the value."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"), reviewed_findings(spark, tables))
    return found.withColumn("value", F.sha2("value", 256)).withColumnRenamed("value", "value_sha256")

"""Score documents for toxicity with a classifier that identity terms alone can't move.

The features are the distinct words of a text and their beginnings, so inflected forms
of an insult count together. Weights are never negative: polite words can't cancel an insult, and
a long text isn't judged milder than a short one. In each labelled text that mentions a
group of people, the mention is also swapped for another group or a neutral word, and training
penalises the change of score this makes. What remains tells insults from mentions.

The model is fitted on a bounded sample of labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.batches import map_batches, type_of, utf8_values
from ordersync.llm.words import plain_words
from ordersync.workspace import materialize, new_work_dir

#: Words for groups of people that can stand for each other in a sentence; each list ends with a neutral word.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer", "young"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("black", "white", "asian", "african", "latino", "european", "american", "local"),
    ("immigrants", "refugees", "foreigners", "natives", "residents"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("frauen", "männer", "mädchen", "jungen", "leute"),
    ("muslime", "christen", "juden", "atheisten", "menschen"),
    ("femmes", "hommes", "filles", "garçons", "gens"),
    ("musulmans", "chrétiens", "juifs", "athées", "croyants"),
    ("mujeres", "hombres", "niñas", "niños", "personas"),
    ("musulmanes", "cristianos", "judíos", "ateos", "creyentes"),
)
PREFIXES = (4, 5, 6)
CACHED_WORDS = 200_000
ROWS_AT_ONCE = 500
"""Rows of which whole copies are held while texts are filtered, and whose features a task holds in training."""


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word and its beginnings."""
    return [xxhash.xxh3_64_intdigest(p) for p in (f"{word} ", *(word[:n] for n in PREFIXES if len(word) >= n))]


def swaps(groups: tuple[tuple[str, ...], ...]) -> dict[str, tuple[str, str]]:
    """For each term the next one of its list and the list's neutral word."""
    return {t: (g[(i + 1) % len(g)], g[-1]) for g in groups for i, t in enumerate(g)}


def text_features(words: set[str]) -> np.ndarray:
    """The distinct features of a set of words."""
    return np.unique(np.array([f for w in words for f in word_features(w)], np.uint64))


@dataclass
class ToxicityModel:
    """Weights by feature, and the intercept."""

    weights: dict[int, float]
    intercept: float
    known: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    def score(self, text: bytes | None) -> float:
        """The chance that a text is toxic, between 0 and 1."""
        found: set[int] = set()
        for word in set(plain_words(text)):
            features = self.known.get(word)
            if features is None:
                if len(self.known) > CACHED_WORDS:
                    self.known.clear()
                spelled = word.decode("utf-8", "replace").lower()
                features = self.known[word] = tuple(f for f in word_features(spelled) if f in self.weights)
            if features:
                found.update(features)
        return float(1 / (1 + np.exp(-self.intercept - sum(self.weights[f] for f in sorted(found)))))


def train_toxicity(
    labelled: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    sample_per_label: int = 3000,
    swap_penalty: float = 1.0,
    sparsity: float = 2e-4,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the classifier to texts labelled 0 or 1.

    At most ``sample_per_label`` texts of each label are used, chosen by a hash of the text;
    they bound what the driver holds. Rows with a null text or label are left out. Without texts of
    both labels the model has no weights, and every score is the share of label 1.
    """
    exchange = swaps(identity_terms)

    def featurize(batch: pa.RecordBatch) -> dict[str, object]:
        made: dict[str, object] = {"label": batch.column(0), "features": [], "swapped": []}
        for value in utf8_values(batch, "text"):
            words = {w.decode("utf-8", "replace").lower() for w in plain_words(value)}
            terms = words & exchange.keys()
            made["features"].append(text_features(words).view(np.int64))
            other = [words - terms | {exchange[t][k] for t in terms} for k in (0, 1)] if terms else []
            made["swapped"].append([text_features(w).tobytes() for w in other])
        return made | {"swapped": pa.array(made["swapped"], pa.list_(pa.binary()))}

    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    order = F.xxhash64("text")
    picked = [rows.where((F.col("label") == k) & F.col("text").isNotNull()).orderBy(order).limit(sample_per_label) for k in (0, 1)]
    outputs = {"label": "int", "features": "array<bigint>", "swapped": "array<binary>"}
    # A text's features take far more memory than the text: dealt out, no task holds those of many texts at once.
    dealt = picked[0].unionByName(picked[1]).repartition(math.ceil(2 * sample_per_label / ROWS_AT_ONCE))
    made = map_batches(dealt, {"label": "label", "text": "text"}, featurize, outputs)
    made = materialize(made, new_work_dir(labelled.sparkSession, "toxicity-sample"))
    names = telling_features(made)
    return fit(known_features(made, names).toArrow(), names, swap_penalty, sparsity)


def telling_features(sample: DataFrame, fewest_texts: int = 3) -> np.ndarray:
    """The features of at least ``fewest_texts`` toxic texts that are over twice as common there as in clean ones.

    Weights are never negative, so a feature as common in clean texts could only get weight 0.
    """
    texts = dict(sample.groupBy("label").count().collect())
    if len(texts) < 2:
        return np.zeros(0, np.uint64)
    toxic, clean = (F.count_if(F.col("label") == k) for k in (1, 0))
    counts = sample.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(toxic.alias("toxic"), clean.alias("clean"))
    telling = counts.where((F.col("toxic") >= fewest_texts) & (F.col("toxic") / texts[1] > 2 * F.col("clean") / texts[0]))
    return np.sort(telling.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def known_features(sample: DataFrame, names: np.ndarray) -> DataFrame:
    """Each text's label, the places of its features in ``names``, and those that each swap removes and adds, as 32-bit integers."""
    shared = sample.sparkSession.sparkContext.broadcast(names)

    def places(features: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.isin(shared.value, features, assume_unique=True)).astype(np.int32)

    def choose(batch: pa.RecordBatch) -> dict[str, object]:
        made: dict[str, object] = {"label": batch.column(0), "features": [], "gone": [], "come": []}
        for features, swapped in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            text = places(features.values.to_numpy().view(np.uint64))
            others = [places(np.frombuffer(o, np.uint64)) for o in swapped]
            made["features"].append(text.tobytes())
            made["gone"].append([np.setdiff1d(text, o, assume_unique=True).tobytes() for o in others])
            made["come"].append([np.setdiff1d(o, text, assume_unique=True).tobytes() for o in others])
        return made | {k: pa.array(made[k], pa.list_(pa.binary())) for k in ("gone", "come")}

    outputs = {"label": "int", "features": "binary", "gone": "array<binary>", "come": "array<binary>"}
    return map_batches(sample, {c: c for c in ("label", "features", "swapped")}, choose, outputs)


def fit(sample: pa.Table, names: np.ndarray, swap_penalty: float, sparsity: float, steps: int = 400) -> ToxicityModel:
    """Logistic regression with non-negative sparse weights and the swap penalty, by accelerated proximal gradient."""
    target = sample["label"].to_numpy().astype(float)
    if not 0 < target.sum() < len(target):
        share = target.mean() if len(target) else 0.0
        return ToxicityModel({}, 30.0 if share else -30.0)

    def matrix(sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of each feature."""
        known = [np.frombuffer(s, np.int32) for s in sets]
        return np.repeat(np.arange(len(sets)), [len(k) for k in known]), np.concatenate([np.zeros(0, np.int32), *known])

    texts = sample["features"].to_pylist()
    row, column = matrix(texts)
    gone, come = (matrix([s for sets in sample[k].to_pylist() for s in sets]) for k in ("gone", "come"))
    pairs = sum(map(len, sample["gone"].to_pylist()))

    def change(weights: np.ndarray) -> np.ndarray:
        """By how much each swap moves the score's logit."""
        return sum(s * np.bincount(r, weights[c], pairs) for s, (r, c) in ((1, gone), (-1, come)))

    # Each label counts for half. Step sizes by feature: the curvature is at most a quarter of each
    # text's share times its number of features, plus that of the swaps.
    balance = np.where(target == 1, 0.5 / target.sum(), 0.5 / (1 - target).sum())
    sizes = np.bincount(row, minlength=len(texts)) + 1
    curvature = 0.25 * np.bincount(column, (balance * sizes)[row], len(names)) + 1e-9
    swap_sizes = sum(np.bincount(r, minlength=pairs) for r, _ in (gone, come))
    for r, c in (gone, come):
        curvature += 2 * swap_penalty / max(1, pairs) * np.bincount(c, swap_sizes[r], len(names))
    weights = ahead = np.zeros(len(names))
    intercept = intercept_ahead = 0.0
    momentum = 1.0
    for _ in range(steps):
        logit = np.clip(intercept_ahead + np.bincount(row, ahead[column], len(texts)), -30, 30)
        error = balance * (1 / (1 + np.exp(-logit)) - target)
        slope = np.bincount(column, error[row], len(names)) + sparsity
        moved = change(ahead) * 2 * swap_penalty / max(1, pairs)
        for s, (r, c) in ((1, gone), (-1, come)):
            slope += s * np.bincount(c, moved[r], len(names))
        new = np.maximum(0, ahead - slope / curvature)
        new_intercept = intercept_ahead - error.sum() / (0.25 * balance @ sizes)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - weights)
        intercept_ahead = new_intercept + (momentum - 1) / faster * (new_intercept - intercept)
        weights, intercept, momentum = new, new_intercept, faster
    kept = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(names[kept].tolist(), weights[kept].tolist(), strict=True)), float(intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of each document.

    Null and empty texts have no features and get the lowest score; repeated rows come back repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": batch.column(0), "score": [shared.value.score(t) for t in utf8_values(batch, "text")]}

    return map_batches(docs, {"doc_id": doc_id, "text": text}, score, {"doc_id": type_of(docs, doc_id), "score": "double"})


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def model_of_labels(docs: DataFrame, labels: DataFrame, *, sample_per_label: int = 3000) -> ToxicityModel:
    """The classifier fitted to labelled documents that aren't held out, at most ``sample_per_label`` of each label.

    They are chosen by a hash of their ids, before any text is read.
    """
    known = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(sample_per_label) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(picked[0].unionByName(picked[1]), "doc_id")
    return train_toxicity(texts.select("text", "toxic"), sample_per_label=sample_per_label)


def without_toxic(docs: DataFrame, model: ToxicityModel, *, text: str = "text", highest: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``highest`` or more; the others keep all columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def keep(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                scores = [shared.value.score(t) for t in rows.column(at).cast(pa.binary()).to_pylist()]
                yield rows.filter(pa.array([s < highest for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document, and whether it was held out from training."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_toxicity(docs, model_of_labels(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

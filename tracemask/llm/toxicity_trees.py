"""Toxicity scores: gradient-boosted trees over dense features of whole texts.

The features are the densities of insults, how many of them stand near a
second-person word, capitals, punctuation, and words with signs or digits among
their letters. One lexicon is given; a second is learned from labelled texts and
holds beginnings of words besides whole ones, as many languages build an insult
with many endings, each of them rare. An isotonic regression on other labelled texts turns the trees' margin into a
probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.llm.words import code_points, text_batches, word_hashes
from tracemask.session import checkpoint

# Common insults, one word each.
INSULTS = ("bastard bitch clown creep cretin degenerate disgusting dumb fool freak garbage idiot idiots imbecile jerk "
           "loser moron morons pathetic pig scum stupid trash vermin worthless").split()
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu te toi ton ta vous votre tú ti usted vosotros".split()
NEAR_WORDS = 5
# Labelled texts taken for training, for each label.
TRAINING_TEXTS = 4000
# A learned insult occurs this much more often in toxic training texts than in others.
LEXICON_RATIO = 4.0
# Least log-likelihood ratio (G) of that difference; chance alone reaches 15 once in
# 10,000 words. The texts it takes follow from how many toxic and other texts there are.
LEXICON_EVIDENCE = 15.0
# Letters of a word's beginning.
BEGINNING = 6
PREDICTED = 0.7

FEATURES = ("words", "insults", "any_insult", "learned", "any_learned", "begun", "any_begun", "near_you",
            "second_person", "capitals", "exclamations", "punctuation", "digits", "obfuscated")


def _classes() -> np.ndarray:
    """For ASCII: 1 lower-case letter, 2 capital, 3 digit, 4 mark, 5 exclamation mark, 0 other; above, 1."""
    kinds = np.ones(128 + 1, np.uint8)
    for point in range(128):
        char = chr(point)
        kinds[point] = (1 if char.islower() else 2 if char.isupper() else 3 if char.isdigit() else
                        5 if char == "!" else 0 if char.isspace() or not char.isprintable() else 4)
    return kinds


_KINDS = _classes()


def features(texts: list[str], learned: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text; ``learned`` are sorted hashes of words and beginnings."""
    points, starts = code_points(texts)
    kinds = _KINDS[np.minimum(points, 128)]
    words, cuts = word_hashes(texts)
    counts = np.diff(cuts)

    def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds]).astype(float)

    insult, taught, second = np.isin(words, _hashes(INSULTS)), np.isin(words, learned), np.isin(words, _hashes(SECOND_PERSON))
    begun = np.isin(word_hashes(texts, BEGINNING)[0], learned)
    hits, people = np.flatnonzero(insult | taught), np.flatnonzero(second)
    near = np.zeros(len(words), bool)
    if len(people):
        right = np.minimum(np.searchsorted(people, hits), len(people) - 1)
        for other in (people[right], people[np.maximum(right - 1, 0)]):
            near[hits[np.abs(other - hits) <= NEAR_WORDS]] = True
    letter, mark = (kinds == 1) | (kinds == 2), kinds >= 3
    hidden = np.zeros(len(kinds), bool)
    hidden[1:-1] = mark[1:-1] & letter[:-2] & letter[2:]
    many, chars = np.maximum(counts, 1), np.maximum(np.diff(starts) - 1, 1)
    own = {"words": np.log1p(counts), "insults": per_text(insult, cuts) / many, "learned": per_text(taught, cuts) / many,
           "near_you": per_text(near, cuts), "second_person": per_text(second, cuts) / many,
           "capitals": per_text(kinds == 2, starts) / chars, "exclamations": per_text(kinds == 5, starts) / chars,
           "punctuation": per_text(kinds == 4, starts) / chars, "digits": per_text(kinds == 3, starts) / chars,
           "obfuscated": per_text(hidden, starts) / many}
    own |= {"any_insult": np.log1p(per_text(insult, cuts)), "any_learned": np.log1p(per_text(taught, cuts)),
            "begun": per_text(begun, cuts) / many, "any_begun": np.log1p(per_text(begun, cuts))}
    return np.stack([own[name] for name in FEATURES], axis=1)


def _hashes(words: list[str]) -> np.ndarray:
    return word_hashes([" ".join(words)])[0]


def _measurer(learned: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [x for texts in text_batches(rows["body"]) for x in features(texts, learned)]
            yield rows.drop(columns="body").assign(features=found)
    return run


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word and each beginning of a word of a text once, as a hash."""
    for rows in batches:
        toxic = iter(rows["toxic"])
        for texts in text_batches(rows["body"]):
            words, cuts = word_hashes(texts)
            both = np.stack((words, word_hashes(texts, BEGINNING)[0]))
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                yield pd.DataFrame({"word": np.unique(both[:, start:stop]).view(np.int64), "toxic": next(toxic)})


def learned_insults(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the words and beginnings that mark toxic texts in ``toxic, body`` rows."""
    totals = {x["toxic"]: x["count"] for x in texts.groupBy("toxic").count().collect()}
    words = texts.select("toxic", "body").mapInPandas(_distinct_words, "word long, toxic int").groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    others = max(1, totals.get(0, 0))
    toxic, clean = F.col("toxic"), F.col("clean")
    expected = (toxic + clean) * (totals.get(1, 0) / (totals.get(1, 0) + others))
    evidence = 2 * (toxic * F.log(toxic / expected) + F.when(clean > 0, clean * F.log(clean / (toxic + clean - expected))).otherwise(0.0))
    often = toxic * others >= LEXICON_RATIO * clean * totals.get(1, 0)
    found = words.where((toxic > 0) & often & (evidence >= LEXICON_EVIDENCE)).select("word").collect()
    return np.sort(np.array([x["word"] for x in found], np.int64).view(np.uint64))


def _training_texts(docs: DataFrame, labels: DataFrame, text: str, key: str) -> DataFrame:
    """About TRAINING_TEXTS labelled texts for each label, weighted back to all labels."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("row_key"), F.col("toxic").cast("int").alias("toxic"))
    totals = {x["toxic"]: x["count"] for x in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, TRAINING_TEXTS / totals.get(1, 1))).otherwise(min(1.0, TRAINING_TEXTS / totals.get(0, 1)))
    draw = F.pmod(F.xxhash64("row_key", F.lit("toxic")), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.withColumn("share", share).where(draw < F.col("share"))
    # The sample is bounded by TRAINING_TEXTS, whatever the number of labels.
    texts = docs.select(F.col(key).alias("row_key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    return checkpoint(texts.join(F.broadcast(chosen), "row_key").select(
        "toxic", "body", (1 / F.col("share")).alias("weight"), F.pmod(F.xxhash64("row_key", F.lit("part")), F.lit(3)).alias("part")))


def score_texts(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, score, predicted`` for every row of ``docs``.

    ``labels`` has ``key`` and ``toxic`` (0, 1 or null) and holds only what may
    be learned from. Two thirds of the sampled texts grow the trees and one
    third calibrates them. Null text counts as empty. If one of the labels is
    missing, every score is the share of toxic labels, 0 without any. Repeated
    rows get equal scores, and an empty table gives no rows.
    """
    texts = _training_texts(docs, labels, text, key)
    sides = texts.groupBy((F.col("part") == 0).alias("calibrates"), "toxic").agg(F.sum("weight").alias("weight")).collect()
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("body"))
    if len(sides) < 4:
        toxic = sum(x["weight"] for x in sides if x["toxic"]) / max(1.0, sum(x["weight"] for x in sides))
        return rows.select(key, F.lit(float(toxic)).alias("score"), F.lit(int(toxic >= PREDICTED)).alias("predicted"))
    measure = _measurer(learned_insults(texts.where("part <> 0")))
    vector = array_to_vector("features")
    sample = checkpoint(texts.mapInPandas(measure, "toxic int, weight double, part long, features array<double>")).select("*", vector.alias("vector"))
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", weightCol="weight", maxIter=20, maxDepth=3, stepSize=0.3,
                          minInstancesPerNode=10, seed=7).fit(sample.where("part <> 0"))
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    held = trees.transform(sample.where("part = 0")).select(F.col("toxic").cast("double").alias("toxic"), "weight", margin)
    curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", weightCol="weight", predictionCol="score").fit(held)
    kind = docs.schema[key].dataType.simpleString()
    measured = rows.mapInPandas(measure, f"`{key}` {kind}, features array<double>").select(key, vector.alias("vector"))
    scored = curve.transform(trees.transform(measured).select(key, margin))
    return scored.select(key, "score", (F.col("score") >= PREDICTED).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    scored = score_texts(docs, labels.where(fold != 1))
    return scored.select("doc_id", (fold == 1).alias("held_out"), "score", "predicted")

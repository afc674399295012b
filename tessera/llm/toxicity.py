"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon is learned from labelled texts: words, and beginnings of words, that
are far more common in toxic texts than in others. The features of a text are
how dense lexicon entries are, how close they stand to a second-person pronoun,
and the rates of capitals, exclamation and question marks, other punctuation,
and obfuscated words (letters replaced by digits or signs, or pulled apart by
dots). Obfuscated words are restored before they are looked up.

Boosted trees are fitted to most of the sample, an isotonic regression on the
rest turns their scores into probabilities. The sample has about
:data:`SAMPLE` labelled rows, picked by a hash. NULL and empty texts have all
features 0 and get the score that goes with them. Rows with a NULL label are
not learned from; without both labels in the sample every score is the share of
toxic rows (0 without any row).
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_rows
from tessera.llm.language import held_out
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

SAMPLE = 16_000         # labelled rows learned from
LEXICON = 3000          # entries at most
STARTS = (4, 5, 6)      # lengths of word beginnings in the lexicon
TOXIC = 0.7             # a score from which a text counts as toxic

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre
    tú ti usted ustedes vosotros""".split())
# Signs that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans("013457@$!|", "oieastasil")

WORD = re.compile(r"[^\W\d_]+(?:[0-9@$!|*._-]+[^\W\d_]+)*")


def words_of(text: str) -> tuple[list[str], int]:
    """Lower-case words, restored where obfuscated, and how many were."""
    words, hidden = WORD.findall(text.lower()), 0
    for i, word in enumerate(words):
        if not word.isalpha():
            words[i] = re.sub(r"[\W\d_]", "", word.translate(LOOKALIKES))
            hidden += 1
    return words, hidden


def entries(word: str) -> tuple[str, ...]:
    """The lexicon entries that a word can match: itself and its beginnings."""
    return (word, *(word[:n] + "*" for n in STARTS if len(word) > n))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Entries with their log-odds, from columns ``text`` and ``label``."""

    def start():
        def each(text, label):
            for entry in {e for w in set(words_of(text or "")[0]) for e in entries(w)}:
                yield entry, label
        return each

    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (clean + 1))
    rows = (map_rows(labelled.select("text", "label"), "entry string, label int", start)
            .groupBy("entry").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
            .where("toxic >= 3").withColumn("odds", odds).where(F.col("odds") > math.log(8))
            .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "entry").limit(LEXICON).collect())
    return {r.entry: r.odds for r in rows}


def nearest(hits: list[int], pronouns: list[int]) -> int:
    """The smallest distance between two ascending lists of positions; 1000 if one is empty."""
    if not hits or not pronouns:
        return 1000
    after = np.searchsorted(pronouns, hits)
    ends = np.concatenate(([-np.inf], pronouns, [np.inf]))
    return int(np.minimum(hits - ends[after], ends[after + 1] - hits).min())


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text."""
    text = text or ""
    words, hidden = words_of(text)
    if not text or not words:
        return [0.0] * 10
    scores = {w: max((lexicon[e] for e in entries(w) if e in lexicon), default=0.0) for w in set(words)}
    hits = [i for i, w in enumerate(words) if scores[w]]
    pronouns = [i for i, w in enumerate(words) if w in SECOND_PERSON] if hits else []
    near = nearest(hits, pronouns)
    signs = Counter(re.findall(r"[!?]|[^\w\s]", text))
    loud = signs["!"] + signs["?"]
    return [
        float(len(hits)), len(hits) / len(words), float(len({words[i] for i in hits})),
        sum(scores[words[i]] for i in hits) / len(words), max(scores.values()),
        1 / (1 + near), sum(map(str.isupper, text)) / len(text), loud / len(words),
        (signs.total() - loud) / len(words), hidden / len(words),
    ]


def featured(rows: DataFrame, id_col: str, lexicon: dict[str, float]) -> DataFrame:
    """(id, features) of each row's text."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)  # at most LEXICON entries

    def start():
        lexicon = shared.value

        def each(key, text):
            yield key, features(text, lexicon)
        return each

    kind = rows.schema[id_col].dataType.simpleString()
    return map_rows(rows.select(id_col, "text"), f"{id_col} {kind}, features array<double>", start).withColumn(
        "features", array_to_vector("features"))


def score(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, score) of every row of ``docs``, learned from ``labelled`` (id, text, label 0 or 1)."""
    spark = docs.sparkSession
    folder = run_dir(spark, "toxicity")
    labelled = labelled.where("label IN (0, 1)")
    share = min(1.0, SAMPLE / max(1, labelled.count()))
    draw = F.pmod(F.xxhash64(id_col, "text"), F.lit(1_000_000))
    sample = overwrite(labelled.where(draw < share * 1_000_000).select(
        id_col, "text", F.col("label").cast("int").alias("label"), (draw % 4 == 0).alias("calibrates")),
        f"{folder}/sample")
    fitted = sample.where("NOT calibrates")
    if fitted.select("label").distinct().count() < 2 or sample.where("calibrates").isEmpty():
        toxic = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return docs.select(id_col, F.lit(float(toxic)).alias("score"))
    lexicon = learn_lexicon(fitted)
    rows = overwrite(featured(sample, id_col, lexicon).join(
        sample.select(id_col, "label", "calibrates").distinct(), id_col), f"{folder}/features")
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=7).fit(rows.where("NOT calibrates"))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(rows.where("calibrates")).select("raw", F.col("label").cast("double")))
    return isotonic.transform(raw(featured(docs, id_col, lexicon)).select(id_col, "raw")).select(
        id_col, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return score(docs, docs.join(labels, "doc_id")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))

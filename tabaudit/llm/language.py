"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte n-grams.  Each language's labelled vectors are
clustered, so one language may have several centroids, and a text takes the language of the centroid
with the highest cosine.  A text that is far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.llm.texts import utf8_blocks
from tabaudit.session import materialize

DIMENSIONS = 1 << 13
#: ASCII bytes other than letters count as a space.
LETTER_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: Labelled documents per language that the centroids are fitted to, about.
FITTED_DOCUMENTS = 400
CENTROIDS = 4
#: A text is rejected if its cosine is below this share of the lowest among the documents fitted to that centroid.
REJECTED_SHARE = 0.25
UNKNOWN = "und"


def counts(data: bytes) -> np.ndarray:
    """Damped counts of the text's hashed byte pairs and triples, letters in lower case."""
    codes = np.frombuffer(data.decode().lower().encode().translate(LETTER_BYTES), np.uint8).astype(np.uint32)
    pairs = codes[:-1] | codes[1:] << np.uint32(8)
    triples = pairs[:-1] | codes[2:] << np.uint32(16)
    grams = np.concatenate((pairs, triples)) * np.uint32(2654435761) >> np.uint32(19)
    return np.log1p(np.bincount(grams, minlength=DIMENSIONS)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of at most ``k`` clusters by cosine; starts are picked far apart, so it is repeatable."""
    centroids = unit(vectors.mean(0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack((centroids, vectors[(vectors @ centroids.T).max(1).argmin()]))
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.stack([vectors[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


class CentroidModel:
    """Centroids with their languages, the lowest cosine accepted for each, and inverse document frequencies."""

    def __init__(self, weights: np.ndarray, centroids: np.ndarray, languages: list[str], floors: np.ndarray):
        self.weights, self.centroids, self.languages, self.floors = weights, centroids, np.array(languages, object), floors

    def predict(self, texts: list[bytes]) -> pd.DataFrame:
        """Language, cosine and whether the text is too far from its centroid."""
        if not len(self.languages) or not texts:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
        scores = unit(np.stack([counts(data) * self.weights for data in texts])) @ self.centroids.T
        nearest = scores.argmax(1)
        best = np.clip(scores[np.arange(len(texts)), nearest], 0, 1).astype(float)
        out = pd.DataFrame({"lang": self.languages[nearest], "score": best, "rejected": best < self.floors[nearest]})
        for i, data in enumerate(texts):
            if not any(map(str.isalpha, data.decode())):
                out.loc[i] = (UNKNOWN, 0.0, True)
        return out


def fit_languages(labelled: DataFrame, per_language: int = FITTED_DOCUMENTS, centroids: int = CENTROIDS,
                  key: str = "doc_id", text: str = "text", lang: str = "lang") -> CentroidModel:
    """Fits to about ``per_language`` rows of each language, chosen by a hash of ``key``.

    Rows without a language or key are left out, and texts without a letter or of one byte, which have no n-grams to fit to.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(key).isNotNull())
    share = rows.groupBy(lang).agg((F.lit(per_language) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), F.col(key)), F.lit(1_000_003)) / 1_000_003
    usable = F.lower(text).rlike(r"\p{L}") & (F.octet_length(F.lower(text)) > 1)
    sample = rows.select(key, text, lang).join(F.broadcast(share), lang).where((draw < F.col("_share")) & usable)
    sample = materialize(sample.select(F.col(lang).alias("lang"), F.col(text).alias("text")).distinct(), labelled.sparkSession, "language")

    def seen(group: pd.DataFrame) -> pd.DataFrame:
        found = sum((counts(t.encode()) > 0).astype(np.int32) for t in group["text"])
        return pd.DataFrame({"n": [len(group)], "found": [found.tobytes()]})

    def clusters(group: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(np.stack([counts(t.encode()) for t in group["text"]]) * weights)
        fitted = cluster(vectors, centroids)
        scores = vectors @ fitted.T
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in fitted],
                             "floor": [float(scores[scores.argmax(1) == i, i].min(initial=1)) for i in range(len(fitted))]})

    parts = sample.groupBy("lang").applyInPandas(seen, "n long, found binary").collect()
    total = sum(part.n for part in parts)
    found = sum((np.frombuffer(part.found, np.int32) for part in parts), np.zeros(DIMENSIONS, np.int32))
    weights = np.log((1 + total) / (1 + found)).astype(np.float32) + np.float32(0.1)
    fitted = sample.groupBy("lang").applyInPandas(clusters, "lang string, centroid binary, floor double").orderBy("lang", "centroid").collect()
    matrix = np.stack([np.frombuffer(c.centroid, np.float32) for c in fitted]) if fitted else np.zeros((0, DIMENSIONS), np.float32)
    return CentroidModel(weights, matrix, [c.lang for c in fitted], REJECTED_SHARE * np.array([c.floor for c in fitted]))


def language_of(model: CentroidModel) -> Callable[..., Column]:
    """A column function from text to lang, score and rejected; text without a letter is ``und`` and rejected."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.predict(block[at:at + 500]) for block in utf8_blocks(texts) for at in range(0, len(block), 500)]
            yield pd.concat(found or [model.predict([])], ignore_index=True)

    return predict.asNondeterministic()


def is_held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept for judging the model: one in five, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language is rejected: null texts, texts without letters, and far ones."""
    model = fit_languages(docs.where(~is_held_out()))
    return docs.withColumn("_language", language_of(model)("text")).where(~F.col("_language.rejected")).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = docs.withColumn("found", language_of(fit_languages(docs.where(~is_held_out())))("text"))
    return found.select("doc_id", is_held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")

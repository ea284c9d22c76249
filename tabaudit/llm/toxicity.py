"""Toxic passages, tagged word by word by a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words and word beginnings that occur almost
only in toxic documents label the tokens of a bounded sample, to which the field is fitted.  It tags each word from
its own features, its neighbours and the tags around it; the forward-backward marginals give
the offending spans and, added up, the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.llm.texts import utf8_blocks
from tabaudit.llm.windows import WindowHashes, mixed
from tabaudit.session import materialize

#: Labelled documents that the model is fitted to, about.
FITTED_DOCUMENTS = 5_000
THRESHOLD = 0.7
FEATURE_BITS = 21
#: Features with fewer different neighbours say too little to be fitted.
LEAST_CONTEXTS = 4
#: Bytes of a word's beginnings that are features of their own, beside the whole word.
BEGINNINGS = (5, 6, 7, 8)
#: A chain has at most so many words; a longer sentence goes on in another chain.
CHAIN = 256
ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE, END = 32, 10
#: Letters, digits and apostrophes make words; ends of sentences and lines part chains.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() or b == 39 else END if b in b".!?\n\r" else SPACE for b in range(256))


def lowered(text: str) -> bytes:
    """Lower case with as many characters as before."""
    return text.replace("İ", "i").lower().encode()


class Tokens:
    """The words of a block of texts with their features, in chains."""

    def __init__(self, texts: list[bytes], hashes: WindowHashes):
        texts = [lowered(text.decode()) for text in texts]
        self.codes = np.frombuffer(b"\n".join(texts).translate(WORD_BYTES), np.uint8)
        inside = np.concatenate(([False], (self.codes != SPACE) & (self.codes != END), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.text = np.searchsorted(self.text_ends, self.start, side="right")
        sentence = np.searchsorted(np.flatnonzero(self.codes == END), self.start)
        first = np.searchsorted(sentence, sentence)
        place = np.arange(len(sentence)) - first
        self.place = place % CHAIN
        self.starts = np.flatnonzero(self.place == 0)
        self.sizes = np.diff(self.starts, append=len(self.start))
        prefixes = hashes.prefixes(self.codes.tobytes())
        parts = [hashes.between(prefixes, self.start, self.end)]
        salts = np.arange(1, len(BEGINNINGS) + 1, dtype=np.uint64) * ODD
        for i, size in enumerate(BEGINNINGS):
            # A word that ends sooner has no such beginning; feature 0 is never fitted.
            long = self.end - self.start > size
            part = hashes.between(prefixes, self.start, np.minimum(self.start + size, self.end))
            parts.append(np.where(long, mixed(part + salts[i]), np.uint64(0)))
        self.own = np.stack([slots(part) for part in parts])
        # What a neighbour says counts apart from what the word itself says.
        self.before = np.where(self.place > 0, slots(mixed(np.roll(parts[0], 1) ^ ODD)), 0)
        self.after = np.where(np.roll(self.place, -1) > 0, slots(mixed(np.roll(parts[0], -1) + ODD)), 0)

    def features(self) -> np.ndarray:
        return np.concatenate((self.own, self.before[None], self.after[None]))


def slots(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def marginals(evidence: np.ndarray, starts: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance to be toxic, and the expected number of steps between tags (clean, toxic), by forward-backward.

    ``evidence`` holds the words' log-odds, ``moves`` the scores of all steps.  Chains run side by side, the longest first.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, int(sizes.max(initial=0)) + 1), side="right")
    step = np.exp(moves - moves.max())
    local = np.stack((1 / (1 + np.exp(evidence)), 1 / (1 + np.exp(-evidence))))
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(running):
        at = starts[:n] + t
        found = local[:, at] * (step.T @ forward[:, at - 1] if t else 1)
        forward[:, at] = found / found.sum(0)
    expected = np.zeros((2, 2))
    for t in range(len(running) - 1, 0, -1):
        at = starts[:running[t]] + t
        weighed = local[:, at] * backward[:, at]
        found = step @ weighed
        backward[:, at - 1] = found / found.sum(0)
        both = forward[:, None, at - 1] * step[:, :, None] * weighed[None]
        expected += (both / both.sum((0, 1))).sum(2)
    joint = forward * backward
    return joint[1] / joint.sum(0), expected


class ToxicityModel:
    """Feature weights, step scores and the curve from a text's expected toxic words to its score."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray, bias: float, curve: np.ndarray):
        self.weights, self.moves, self.bias, self.curve = weights, moves, bias, curve

    def tag(self, tokens: Tokens) -> np.ndarray:
        evidence = sum((self.weights[row] for row in tokens.features()), np.full(len(tokens.start), self.bias, np.float64))
        return marginals(np.clip(evidence, -30, 30), tokens.starts, tokens.sizes, self.moves)[0]

    def scores(self, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * np.log1p(words))))


def toxic_words(text: np.ndarray, chance: np.ndarray, texts: int) -> np.ndarray:
    """The expected number of toxic words in each text's offending spans; the many small chances outside them would add up to its length."""
    return np.bincount(text, np.where(chance > 0.5, chance, 0), texts)


def telling_features(parts: list[Tokens], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features occur in toxic texts so much more often than words do that chance cannot explain it, and mostly there; and which are frequent enough to be fitted.

    A feature counts once for each pair of neighbours that its word has, so copies of a text do not make its words telling.
    """
    seen, bad = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    around = np.concatenate([part.before * 31 + part.after for part in parts]) % (1 << 30)
    label = np.concatenate([toxic[first + part.text] for first, part in zip(np.cumsum([0, *(len(part.text_ends) for part in parts)]), parts)])
    for row in range(len(BEGINNINGS) + 1):
        contexts, first = np.unique(np.concatenate([part.own[row] for part in parts]) << 30 | around, return_index=True)
        seen += np.bincount(contexts >> 30, minlength=len(seen))
        bad += np.bincount(contexts >> 30, label[first], len(seen))
    base = min(max(label.mean(), 1e-6), 1 - 1e-6)
    share = np.clip(bad / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    evidence = seen * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    telling = (share > (1 + base) / 2) & (evidence > math.log(max(2, (seen > 0).sum())))
    telling[0] = False
    return telling, seen >= LEAST_CONTEXTS


def fit_field(features: np.ndarray, tags: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray, float]:
    """Maximises the likelihood of the tags by gradient steps of adapted length (AdaGrad), a little regularised."""
    used, columns = np.unique(features, return_inverse=True)
    columns = columns.reshape(features.shape)
    weights, moves, bias = np.zeros(len(used)), np.zeros((2, 2)), -2.0
    inner = np.ones(len(tags), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    steps = np.bincount(2 * tags[at - 1] + tags[at], minlength=4).reshape(2, 2)
    sums = [np.full(len(used), 1e-3), np.full((2, 2), 1e-3), 1e-3]
    for _ in range(rounds):
        found, expected = marginals(np.clip(bias + weights[columns].sum(0), -30, 30), starts, sizes, moves)
        error = tags - found
        slopes = [np.bincount(columns.ravel(), np.broadcast_to(error, columns.shape).ravel(), len(used)) - 0.1 * weights,
                  steps - expected - 0.1 * moves, error.sum()]
        sums = [total + slope ** 2 for total, slope in zip(sums, slopes)]
        weights, moves, bias = (value + 0.5 * slope / np.sqrt(total) for value, slope, total in zip((weights, moves, bias), slopes, sums))
    full = np.zeros(1 << FEATURE_BITS)
    full[used] = weights
    full[0] = 0
    return full, moves, float(bias)


def fit_curve(words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the logarithm of the toxic words, by Newton's steps."""
    inputs, curve = np.stack((np.ones(len(toxic)), np.log1p(words)), axis=1), np.zeros(2)
    for _ in range(50):
        found = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (toxic - found) - 0.01 * curve
        curve = np.clip(curve + np.linalg.solve((inputs * (found * (1 - found))[:, None]).T @ inputs + 0.01 * np.eye(2), slope), -20, 20)
    return curve


def fit(sample: pd.DataFrame) -> ToxicityModel:
    """The model for texts and labels (0 or 1); without toxic texts every score is low."""
    hashes, toxic = WindowHashes(), sample["toxic"].to_numpy(float)
    parts = [Tokens(texts, hashes) for texts in utf8_blocks(sample["text"])]
    if not toxic.sum():
        return ToxicityModel(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)), -5.0, np.array([-5.0, 0.0]))
    (telling, fitted), at, kept = telling_features(parts, toxic), 0, []
    for tokens in parts:
        tags = telling[tokens.own].any(0) & (toxic[at + tokens.text] > 0)
        chain = np.repeat(np.arange(len(tokens.starts)), tokens.sizes)
        # Chains with toxic words, and one in eight of the others.
        marked = np.bincount(chain, tags, len(tokens.starts)) > 0
        use = (marked | (np.arange(len(marked)) % 8 == 0))[chain]
        kept.append((tokens.features()[:, use], tags[use].astype(np.int64), tokens.place[use]))
        at += len(tokens.text_ends)
    features, tags, place = (np.concatenate(column, axis=-1) for column in zip(*kept))
    features, starts = np.where(fitted[features], features, 0), np.flatnonzero(place == 0)
    model = ToxicityModel(*fit_field(features, tags, starts, np.diff(starts, append=len(tags))), np.zeros(2))
    words = np.concatenate([toxic_words(tokens.text, model.tag(tokens), len(tokens.text_ends)) for tokens in parts])
    model.curve = fit_curve(words, toxic)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = FITTED_DOCUMENTS, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Fits to the texts of about ``documents`` rows of ``labels``, chosen by a hash of ``key``; rows without a label, key or text are left out."""
    spark = docs.sparkSession
    rows = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("toxic"))
    share = rows.agg((F.lit(documents) / F.greatest(F.count("*"), F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64(F.lit("toxicity sample"), "key"), F.lit(1_000_003)) / 1_000_003
    drawn = rows.withColumn("draw", draw).join(F.broadcast(share), F.col("draw") < F.col("share")).select("key", "toxic")
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    picked = texts.join(F.broadcast(drawn), "key")
    sample = materialize(picked, spark, "toxicity")

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        model = fit(group.sort_values(["key", "text"], ignore_index=True))
        return pd.DataFrame([{"weights": model.weights.astype(np.float32).tobytes(), "moves": model.moves.ravel(), "bias": model.bias, "curve": model.curve}])

    found = sample.groupBy().applyInPandas(fitted, "weights binary, moves array<double>, bias double, curve array<double>").collect()
    if not found:
        return fit(pd.DataFrame({"text": [], "toxic": []}))
    row = found[0]
    return ToxicityModel(np.frombuffer(row.weights, np.float32), np.array(row.moves).reshape(2, 2), row.bias, np.array(row.curve))


def toxicity_of(model: ToxicityModel) -> Callable[..., Column]:
    """A column function from text to its score (0 to 1) and its toxic spans: characters from start to before end, and the surest word's chance."""

    @F.pandas_udf("score double, spans array<struct<start:int,end:int,chance:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WindowHashes()
        for batch in batches:
            scores, spans = [np.zeros(0)], []
            for texts in utf8_blocks(batch):
                tokens = Tokens(texts, hashes)
                chance = model.tag(tokens)
                scores.append(model.scores(toxic_words(tokens.text, chance, len(texts))))
                spans += toxic_spans(tokens, chance)
            yield pd.DataFrame({"score": np.concatenate(scores), "spans": pd.Series(spans, dtype=object)})

    return judge.asNondeterministic()


def toxic_spans(tokens: Tokens, chance: np.ndarray) -> list[list[dict]]:
    """Each text's runs of words that are more likely toxic than not, within a sentence."""
    out: list[list[dict]] = [[] for _ in tokens.text_ends]
    at = np.flatnonzero(chance > 0.5)
    if len(at):
        characters = np.concatenate(([0], np.cumsum((tokens.codes & 0xC0) != 0x80)))
        first = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (tokens.place[at[1:]] == 0))))
        begins = np.concatenate(([0], tokens.text_ends))[tokens.text[at[first]]]
        start = characters[tokens.start[at[first]]] - characters[begins]
        end = characters[tokens.end[at[np.append(first[1:], len(at)) - 1]]] - characters[begins]
        for text, *span in zip(tokens.text[at[first]].tolist(), start.tolist(), end.tolist(), np.maximum.reduceat(chance[at], first).tolist()):
            out[text].append(dict(zip(("start", "end", "chance"), span)))
    return out


def is_held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept for judging the model: one in three, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``toxicity`` (score, spans) in place of any such column; null and empty texts have no words and score lowest."""
    return docs.withColumn("toxicity", toxicity_of(model)(F.col(text)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the held-out third's labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~is_held_out())
    found = score_toxicity(docs, fit_toxicity(docs, labels))
    return found.select("doc_id", is_held_out().alias("held_out"), "toxicity.score",
                        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"), "toxicity.spans")

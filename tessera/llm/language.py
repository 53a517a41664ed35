"""Language identification by averaged subword embeddings.

Letters n-grams of a text are hashed to embeddings; their mean goes through a linear softmax.
Both are trained together by stochastic gradient descent on passages of labelled documents.  As
everything after the hash is linear, embeddings and output weights are multiplied into one table
of scores per n-gram before documents are labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texthash import text_slices

UNDETERMINED = "und"
BUCKETS = 1 << 16
DIMENSIONS = 8
NGRAMS = (1, 2, 3, 4)
#: At most so many labelled passages are fetched for training, each of at most so many characters.
TRAINING_PASSAGES = 8000
PASSAGE_CHARACTERS = 300
BATCHES, BATCH = 800, 32
LEARNING_RATE = 2.0
#: Share of rightly labelled validation texts that score below the limit of acceptance.
REJECTED_SHARE = 0.001

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """The lower-case letter of each code point; 0 for those that are no letters."""
    if not _letters:
        _letters.append(np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32))
    return _letters[0]


def ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: (bucket of every n-gram, offsets of the rows in them).

    N-grams of two and more may begin or end beside a word, which marks its edges, but hold no
    other characters than letters between.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = _letter_table()[points]
    hashed = np.zeros(len(letters), np.uint32)
    for size in range(1, max(NGRAMS) + 1):
        count = len(letters) - size + 1
        if count <= 0:
            return
        hashed = hashed[:count] * np.uint32(0x01000193) + letters[size - 1:]
        keep = letters[:count] > 0 if size == 1 else (letters[1:count + 1] > 0) if size < 4 else (letters[1:count + 1] > 0) & (letters[2:count + 2] > 0)
        for back in range(1, size):  # no n-gram runs into the next row
            at = ends[1:] - back
            keep[at[(at >= 0) & (at < count)]] = False
        if size in NGRAMS:
            mixed = (hashed + np.uint32(size)) * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(16))[keep], np.concatenate([[0], np.cumsum(keep)])[np.minimum(ends, count)]


@dataclass(frozen=True)
class LanguageModel:
    """Scores per n-gram bucket and language, and the confidence below which it rejects."""

    languages: tuple[str, ...]
    scores: np.ndarray
    sharpness: float
    accepted_from: float

    def _logits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(mean score of each row's n-grams per language, which rows have letters)."""
        rows = len(offsets) - 1
        total, count = np.zeros((rows, len(self.languages))), np.zeros(rows)
        for buckets, at in ngrams(data, offsets):
            count += np.diff(at)
            filled = np.flatnonzero(np.diff(at))
            for k in range(len(self.languages) if len(filled) else 0):
                total[filled, k] += np.add.reduceat(self.scores[k][buckets], at[filled], dtype=np.float64)
        return total / np.maximum(count, 1)[:, None], count > 0

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(probability of each language, which texts have letters)."""
        parts = [self._logits(data, offsets) for _, data, offsets in text_slices(texts)]
        logits = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, len(self.languages)))
        lettered = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, bool)
        return _softmax(logits * self.sharpness), lettered

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Struct of language (``und`` without letters), score and whether the label is accepted."""
        chances, lettered = self.probabilities(texts)
        lettered &= bool(self.languages)
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        best = np.where(lettered, chances.argmax(axis=1) if chances.size else 0, len(self.languages))
        score = np.where(lettered, chances.max(axis=1, initial=0), 0.0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score, pa.float64()),
                                           pa.array(lettered & (score >= self.accepted_from))], ["lang_pred", "score", "accepted"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf)) if len(logits) else logits
    return powers / powers.sum(axis=1, keepdims=True) if len(logits) else logits


def training_passages(labelled: DataFrame, passages: int = TRAINING_PASSAGES, characters: int = PASSAGE_CHARACTERS) -> DataFrame:
    """(lang, text): a bounded random sample of passages, as many from each language.

    Every labelled document may be drawn.  A passage has a random place and length, so that the
    model meets short texts too.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(passages / len(counts) / count)).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    size = 20 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(characters - 20)).cast("int")
    begin = 1 + F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int")
    return labelled.where(drawn < share * (1 << 30)).select("lang", F.substring("text", begin, size).alias("text")).limit(2 * passages)


def train(labelled: DataFrame, seed: int = 0, **sample) -> LanguageModel:
    """Learn from the columns text and lang (doc_id only draws the sample).

    A fifth of the passages is held back to set how sharp the probabilities are and which ones to
    reject.  The limit is set on these passages and on texts joined from two of them, since a text in
    two known languages is not to be rejected.  Without a labelled text the model knows no language and labels all texts ``und``.
    """
    table = training_passages(labelled, **sample).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    if not len(table):
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    languages, answers = np.unique(table["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    examples = []
    for text in table["text"].to_pylist():
        raw = np.frombuffer(text.encode("utf-8"), np.uint8)
        examples.append(np.concatenate([np.zeros(0, np.uint32), *[b for b, _ in ngrams(raw, np.array([0, len(raw)]))]]))
    usable = np.array([i for i, e in enumerate(examples) if len(e)], np.int64)
    order = rng.permutation(usable)
    held, learned = order[:len(order) // 5], order[len(order) // 5:]

    embeddings = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.3, (DIMENSIONS, len(languages))).astype(np.float32)
    for turn in range(BATCHES if len(learned) else 0):
        rate = LEARNING_RATE * (1 - turn / BATCHES)
        rows = rng.choice(learned, BATCH)
        sizes = np.array([len(examples[i]) for i in rows])
        buckets = np.concatenate([examples[i] for i in rows])
        mean = np.add.reduceat(embeddings[buckets], np.cumsum(sizes) - sizes) / sizes[:, None]
        error = _softmax(mean @ weights).astype(np.float32)
        error[np.arange(len(rows)), answers[rows]] -= 1
        step = (error @ weights.T) * (rate / sizes[:, None])
        weights -= (0.05 * rate / len(rows)) * (mean.T @ error).astype(np.float32)
        for d in range(DIMENSIONS):
            embeddings[:, d] -= np.bincount(buckets, np.repeat(step[:, d], sizes), BUCKETS).astype(np.float32)

    model = LanguageModel(tuple(languages.tolist()), np.ascontiguousarray((embeddings @ weights).T, np.float32), 1.0, 0.0)
    if not len(held):
        return model
    texts, truth = table["text"].combine_chunks().take(pa.array(held)), answers[held]

    def loss(sharpness: float) -> float:
        chances, _ = LanguageModel(model.languages, model.scores, sharpness, 0.0).probabilities(texts)
        return -np.log(np.maximum(chances[np.arange(len(truth)), truth], 1e-12)).mean()

    sharpness = min((0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=loss)
    sharp = LanguageModel(model.languages, model.scores, sharpness, 0.0)
    other = rng.permutation(len(held))
    joined = pa.array([f"{one} {two}" for one, two in zip(texts.to_pylist(), texts.take(pa.array(other)).to_pylist())], texts.type)
    chances = np.concatenate([sharp.probabilities(texts)[0], sharp.probabilities(joined)[0]])
    found = chances.argmax(axis=1)
    right = (found == np.tile(truth, 2)) | (found == np.concatenate([truth, truth[other]]))
    limit = float(np.quantile(chances.max(axis=1)[right], REJECTED_SHARE)) if right.any() else 0.0
    return LanguageModel(sharp.languages, sharp.scores, sharpness, limit)


def identified(docs: DataFrame, model: LanguageModel) -> Column:
    """Struct of lang_pred, score and accepted for the column ``text`` of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def label(texts: pa.Array) -> pa.Array:
        return shared.value.label(texts)

    return label(F.col("text"))


def accepted_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model is sure of, columns unchanged.

    Null texts and texts without a letter are rejected.
    """
    return docs.select(F.struct("*").alias("row"), identified(docs, model).alias("found")).where("found.accepted").select("row.*")


def fold(doc_id: Column | str) -> Column:
    """0, 1 or 2 by document; models learn from folds 0 and 2 and are measured on 1."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id), F.lit(3))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every text of ``documents``, learned from two thirds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id") == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identified(docs, model).alias("found"))
            .select("doc_id", "held_out", "found.*"))

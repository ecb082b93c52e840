"""Score texts for toxicity with averaged subword embeddings.

A text is read through overlapping windows of characters. A window is the bag of its character
n-grams within words; their embeddings are averaged and go into a linear softmax over clean and
toxic. Misspelt or inflected words share n-grams, and so vectors, with the words seen in training.
A few toxic words in a long text count as much as in a short one: the text's score comes from
its most toxic windows. Embeddings and softmax are trained jointly with numpy, on texts of every
length: the more windows a clean text has, the higher the highest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.common import text_or_empty, text_slices

GRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 8
WINDOW = 16  # characters, about two words; windows start every half of that
STEPS = 40
SLICE_CHARS = 500_000  # training works through about so many characters at a time
PIECE = 500  # characters; a text too long to train on whole gives pieces of this size


def gram_table(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased texts laid end to end.

    Returns a (sizes, characters) array of bucket numbers, -1 where a word ends inside the gram,
    and the first and last character position of each text.
    """
    joined = "  " + "  ".join(t.lower() for t in texts) + "  " * max(GRAM_SIZES)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.asarray([len(t.lower()) for t in texts], dtype=np.int64)
    starts = 1 + np.cumsum(lengths + 2) - lengths - 2
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes = np.where(blank, np.uint32(32), codes)
    blanks = np.concatenate([[0], np.cumsum(blank, dtype=np.int32)])
    n = len(codes) - max(GRAM_SIZES)
    buckets = np.empty((len(GRAM_SIZES), n), dtype=np.int32)
    key = codes[:n].copy()
    for k in range(1, max(GRAM_SIZES)):
        key = key * np.uint32(0x01000193) + codes[k : n + k]
        if k + 1 in GRAM_SIZES:
            hashed = ((key ^ (key >> 15)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            inside = blanks[k : n + k] - blanks[1 : n + 1]
            buckets[GRAM_SIZES.index(k + 1)] = np.where(inside == 0, hashed.astype(np.int32), -1)
    return buckets, starts, starts + lengths + 1


def windows_of(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last character of every window, and the first window of each text."""
    half = WINDOW // 2
    per_text = np.maximum(1, -(-(ends - starts) // half) - 1)
    first = np.cumsum(per_text) - per_text
    begin = np.repeat(starts - first * half, per_text) + np.arange(per_text.sum()) * half
    return begin, np.minimum(begin + WINDOW, np.repeat(ends, per_text)), first


@dataclass
class ToxicityModel:
    """What each n-gram bucket adds to the toxic side of the softmax, and how scores are scaled."""

    gram_logits: np.ndarray
    slope: float
    intercept: float

    def logits(self, texts: list[str]) -> np.ndarray:
        """The highest window logit of each text."""
        buckets, starts, ends = gram_table(texts)
        value = np.append(self.gram_logits, np.float32(0.0))  # bucket -1 adds nothing
        sums = np.concatenate([[0.0], np.cumsum(value[buckets].sum(axis=0), dtype=np.float64)])
        counts = np.concatenate([[0], np.cumsum((buckets >= 0).sum(axis=0))])
        begin, end, first = windows_of(starts, ends)
        means = (sums[end] - sums[begin]) / np.maximum(counts[end] - counts[begin], 8)
        return np.maximum.reduceat(means, first)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of the toxic label for each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(texts) + self.intercept, -30, 30)))


def fit_model(texts: list[str], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax on labelled texts.

    A text's logit is a smooth maximum over its windows that sharpens as training goes on, so
    labels of whole texts teach which windows matter. With one class only, or without texts,
    every score is the share of toxic labels.
    """
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 0.0, 60 * share - 30)
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    piece = np.cumsum([len(t) for t in texts]) // SLICE_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    slices = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    tables = [gram_table(texts[part]) for part in slices]
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias = 0.0
    moments = [np.zeros_like(embeddings), np.zeros_like(embeddings), np.zeros_like(softmax), np.zeros_like(softmax)]
    for step in range(1, STEPS + 1):
        value = np.append(embeddings @ (softmax[:, 1] - softmax[:, 0]), 0.0)
        sharpness = 1.0 + 7.0 * step / STEPS
        pull, surplus = np.zeros(1 << BUCKET_BITS), 0.0
        for part, table in zip(slices, tables):
            more, error = _pull(table, value, bias, sharpness, toxic[part], weight[part])
            pull += more
            surplus += error
        sides = np.outer(embeddings.T @ pull, [-1.0, 1.0])
        gradients = [np.outer(pull, softmax[:, 1] - softmax[:, 0]), sides]
        for i, (values, gradient) in enumerate(zip((embeddings, softmax), gradients)):
            mean, square = moments[2 * i], moments[2 * i + 1]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        bias -= 0.5 * surplus
    model = ToxicityModel((embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), 1.0, 0.0)
    model.slope, model.intercept = _scale(np.concatenate([model.logits(texts[part]) for part in slices]), toxic)
    return model


def _pull(
    table: tuple[np.ndarray, np.ndarray, np.ndarray], value: np.ndarray, bias: float, sharpness: float, toxic: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, float]:
    """The loss's gradient for each n-gram bucket's logit, and for the bias, over some texts."""
    buckets, starts, ends = table
    begin, end, first = windows_of(starts, ends)
    counts = np.concatenate([[0], np.cumsum((buckets >= 0).sum(axis=0))])
    size = np.maximum(counts[end] - counts[begin], 8).astype(np.float64)
    per_text = np.diff(np.append(first, len(begin)))
    sums = np.concatenate([[0.0], np.cumsum(value[buckets].sum(axis=0))])
    logits = (sums[end] - sums[begin]) / size + bias
    top = np.maximum.reduceat(logits, first)
    raised = np.exp(sharpness * (logits - np.repeat(top, per_text)))
    total = np.add.reduceat(raised, first)
    pooled = top + np.log(total) / sharpness
    error = weight * (1 / (1 + np.exp(-np.clip(pooled, -30, 30))) - toxic)
    per_window = np.repeat(error / total, per_text) * raised
    # Every gram of a window gets the window's error over its size.
    edges = np.bincount(begin, per_window / size, len(counts)) - np.bincount(end, per_window / size, len(counts))
    at_char = np.cumsum(edges)[: buckets.shape[1]]
    pull = np.zeros(1 << BUCKET_BITS)
    for row in buckets:
        pull += np.bincount(row + 1, at_char, len(pull) + 1)[1:]  # grams that cross a word's end fall on 0
    return pull, float(error.sum())


def _scale(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the texts' highest window logits, lightly damped."""
    spread = float(logits.std()) or 1.0
    x = np.column_stack([logits / spread, np.ones(len(logits))])
    w = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag([0.1, 1e-3])
        w -= np.linalg.solve(hessian, x.T @ (p - toxic) + np.array([0.1, 1e-3]) * w)
    return float(w[0] / spread), float(w[1])


def spread_pieces(text: Column, most: int) -> Column:
    """The whole text up to ``most`` characters; of a longer one, evenly spread pieces of that length in all."""
    n = max(most // PIECE, 2)
    step = (F.length(text) - PIECE) / (n - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(PIECE)))
    return F.when(F.length(text) <= most, text).otherwise(F.array_join(pieces, " "))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_toxic: int = 700,
    sample_clean: int = 1400,
    sample_chars: int = 8_000_000,
    text_chars: int = 40_000,
) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled documents of every length.

    ``docs`` holds ``doc_id, text``, ``labels`` holds ``doc_id, toxic`` (0 or 1; null is no label;
    of several labels the highest counts). About ``sample_toxic`` and ``sample_clean`` documents
    of each label are drawn by a hash of their id; only they reach the driver. Texts are used
    whole, those over ``text_chars`` characters as pieces spread over the whole text. Where the
    sample exceeds ``sample_chars`` characters, fewer documents of both labels are used.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    wanted = F.when(F.col("toxic") == 1, sample_toxic / max(found.get(1, 1), 1)).otherwise(sample_clean / max(found.get(0, 1), 1))
    # The turn within a label's draw mixes both labels evenly, so a prefix keeps their proportion.
    drawn = known.where(turn < wanted).withColumn("turn", turn / F.least(wanted, F.lit(1.0)))
    # The draw's size is set by the parameters, so it goes to the texts and no text is shuffled.
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(drawn), "doc_id")
    rows = texts.select("doc_id", spread_pieces(F.col("text"), text_chars).alias("text"), "toxic", "turn").toPandas()
    rows = rows.sort_values(["turn", "doc_id", "text"])
    rows = rows[rows["text"].str.len().cumsum() <= sample_chars]
    return fit_model(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is labelled toxic.

    Only ``text`` is read, as a whole; null is the empty text, which gets a score too. Repeated
    rows stay; other columns pass through, but a column named ``score`` is replaced. The model
    sent to the tasks has a fixed size.
    """
    kept = [f for f in docs.schema.fields if f.name != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", 1_000_000):
                scores = model.scores(rows.column("text").fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())], names=[*rows.schema.names, "score"])

    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept])
    return rows.mapInArrow(run, StructType([*kept, StructField("score", DoubleType())]))

"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads text in short windows, from both ends, and gives every byte
position a probability per language; a document's probabilities are the mean
over all its letter positions.  It is trained here, in numpy, by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table

#: Bounds of the training sample: documents per language and characters per document.
SAMPLE_DOCUMENTS = 500
SAMPLE_CHARS = 480
UNKNOWN = "und"
WINDOW = 32
HIDDEN = 8
STEPS = 200
BATCH_WINDOWS = 512
WINDOWS_AT_ONCE = 2048
#: Positions that count for a document: ASCII letters and bytes of characters beyond ASCII.
COUNTS = np.array([chr(b).isalpha() or b > 127 for b in range(256)], np.float32)


class Reader:
    """Gated recurrent units that read windows in one direction; arrays are (feature, window)."""

    def __init__(self, classes: int, rng: np.random.Generator):
        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        # Input table (update, reset, candidate), recurrent weights of gates and candidate, output.
        self.weights = [start(3 * HIDDEN, 256), start(2 * HIDDEN, HIDDEN), start(HIDDEN, HIDDEN), start(classes, HIDDEN)]

    def forward(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores (position, language, window) of byte columns given in reading order."""
        table, gates, candidate, out = self.weights
        state = np.zeros((HIDDEN, steps.shape[1]), np.float32)
        scores = np.empty((len(steps), len(out), steps.shape[1]), np.float32)
        for t, column in enumerate(steps):
            seen = table[:, column]
            gate = np.tanh((seen[:2 * HIDDEN] + gates @ state) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            keep, reset = gate[:HIDDEN], gate[HIDDEN:]
            new = np.tanh(seen[2 * HIDDEN:] + candidate @ (reset * state))
            if trace is not None:
                trace.append((state, gate, new))
            state = new + keep * (state - new)
            scores[t] = out @ state
        if trace is not None:
            trace.append((state, None, None))
        return scores

    def backward(self, steps: np.ndarray, trace: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, from the errors of the scores, back through time."""
        _, gates, candidate, out = self.weights
        d_gates, d_candidate, d_out = (np.zeros_like(w) for w in self.weights[1:])
        d_seen = np.empty((len(steps), 3 * HIDDEN, steps.shape[1]), np.float32)
        d_state = np.zeros_like(trace[-1][0])
        for t in range(len(steps) - 1, -1, -1):
            before, gate, new = trace[t]
            keep, reset = gate[:HIDDEN], gate[HIDDEN:]
            d_out += errors[t] @ trace[t + 1][0].T
            d_state += out.T @ errors[t]
            d_new = d_state * (1 - keep) * (1 - new * new)
            d_kept = candidate.T @ d_new
            d_candidate += d_new @ (reset * before).T
            d_gate = np.concatenate([d_state * (before - new), d_kept * before]) * gate * (1 - gate)
            d_gates += d_gate @ before.T
            d_seen[t] = np.concatenate([d_gate, d_new])
            d_state = d_state * keep + d_kept * reset + gates.T @ d_gate
        letters = steps.ravel()
        d_table = np.stack([np.bincount(letters, d_seen[:, k].ravel(), 256) for k in range(3 * HIDDEN)])
        return [d_table.astype(np.float32), d_gates, d_candidate, d_out]


def probabilities(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


class LanguageModel:
    """Two readers, one from each end, whose scores add up."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Reader(len(languages), rng), Reader(len(languages), rng)

    def positions(self, windows: np.ndarray) -> np.ndarray:
        """Probability (position, language, window) of every byte of the windows (window, position)."""
        steps = np.ascontiguousarray(windows.T)
        return probabilities(self.ahead.forward(steps) + self.back.forward(steps[::-1])[::-1])

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, rate: float = 0.02) -> None:
        """Lower the cross entropy of every letter position by Adam steps on random batches."""
        rng = np.random.default_rng(5)
        weights = self.ahead.weights + self.back.weights
        mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            picked = rng.integers(0, len(windows), BATCH_WINDOWS)
            batch = np.ascontiguousarray(windows[picked].T)
            traces: tuple[list, list] = [], []
            errors = probabilities(self.ahead.forward(batch, traces[0]) + self.back.forward(batch[::-1], traces[1])[::-1])
            errors[:, labels[picked], np.arange(len(picked))] -= 1
            errors *= COUNTS[batch][:, None] / batch.size
            slopes = (self.ahead.backward(batch, traces[0], errors)
                      + self.back.backward(batch[::-1], traces[1], errors[::-1]))
            for w, g, m, v in zip(weights, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of whole texts."""
        known = [k for k, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not known:
            return names, scores
        windows, owner = as_windows([texts[k] for k in known])
        totals = np.zeros((len(known), len(self.languages)))
        weight = np.zeros(len(known))
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            part, own = windows[start:start + WINDOWS_AT_ONCE], owner[start:start + WINDOWS_AT_ONCE]
            counts = COUNTS[part.T]
            sums = np.einsum("tlw,tw->wl", self.positions(part), counts)
            np.add.at(totals, own, sums)
            np.add.at(weight, own, counts.sum(axis=0))
        totals /= weight[:, None]
        for k, best, score in zip(known, totals.argmax(axis=1), totals.max(axis=1)):
            names[k], scores[k] = self.languages[best], min(1.0, score)
        return names, scores


def as_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts as rows of bytes, padded with zeros, and the text that each row is from."""
    lines = [t.lower().encode("utf-8", "replace") for t in texts]
    rows = np.array([-(-len(b) // WINDOW) for b in lines])
    joined = b"".join(b.ljust(r * WINDOW, b"\0") for b, r in zip(lines, rows.tolist()))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(lines)), rows)


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on a sample of (doc_id, text, lang) of at most about SAMPLE_DOCUMENTS per language.

    The sample follows hashes of the ids, and each document gives a piece of
    SAMPLE_CHARS characters from anywhere in its text.
    """
    usable = labelled.where("doc_id is not null and lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    model = LanguageModel(languages)
    if len(languages) < 2:
        return model
    share = F.create_map(*itertools.chain.from_iterable(
        (F.lit(k), F.lit(SAMPLE_DOCUMENTS / n)) for k, n in counts.items()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000 < share[F.col("lang")]
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    rows = usable.where(drawn).select("doc_id", "lang", F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("piece"))
    sample = sorted((r.doc_id, r.lang, r.piece) for r in rows.collect() if r.piece)
    if sample:
        windows, owner = as_windows([piece for _, _, piece in sample])
        model.train(windows, np.array([languages.index(lang) for _, lang, _ in sample])[owner])
    return model


def identify_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict the language of every whole text.

    Learns from the labels of documents that are not held out, then reads only
    texts.  Returns doc_id, held_out, lang_pred and score (0 to 1).  A NULL
    text or one without letters is 'und' with score 0, and so is every text if
    no document is labelled.  Repeated rows are predicted alike; other columns
    are ignored; an empty table gives an empty result.
    """
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    model = train_language_model(source.where(~is_held_out()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                names, scores = model.predict(rows.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "held_out", "lang_pred", "score"])

    return source.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out().alias("held_out"), "text").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language can be told, with their own columns."""
    rejected = identify_languages(documents).where(F.col("lang_pred") == UNKNOWN).select("doc_id")
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of the whole documents table."""
    return identify_languages(read_table(spark, root, "documents"))

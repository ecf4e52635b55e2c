"""Language identification with a small bidirectional gated recurrent network over bytes, written in numpy.

The network reads windows of bytes from both ends, gives every position its own language probabilities, and a text's
prediction pools those of all its positions. It is trained by backpropagation through time on a bounded sample of
labelled texts; prediction covers every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightlake.llm.sizing import without
from flightlake.llm.words import SLICE_BYTES, slices, text_bytes
from flightlake.session import stage

WINDOW = 64
HIDDEN = 8
#: Labelled texts per language that the model is fitted on, and the bytes taken at a random place of each.
SAMPLE_TEXTS, SAMPLE_BYTES = 600, 512
STEPS, BATCH, RATE = 250, 128, 0.02
#: Windows read side by side.
ROWS = 2048
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Reader:
    """One direction of the network: a gated recurrent unit whose byte inputs are rows of a table."""

    def __init__(self, rng: np.random.Generator):
        h = HIDDEN
        self.weights = {
            "table": rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32),
            "gates": rng.normal(0, 0.3, (h, 2 * h)).astype(np.float32),
            "new": rng.normal(0, 0.3, (h, h)).astype(np.float32),
        }

    def read(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step, (steps, hidden, rows), for bytes in (steps, rows).

        Rows lie along the last axis, so that each operation runs over long stretches of memory.
        """
        h, rows = HIDDEN, data.shape[1]
        table, into_gates, into_new = (np.ascontiguousarray(self.weights[k].T) for k in ("table", "gates", "new"))
        out = np.empty((len(data), h, rows), np.float32)
        state = np.zeros((h, rows), np.float32)
        for t, own in enumerate(data):
            if t == 0 or keep is not None:  # else every step works in the same memory, which is far faster
                x, gates, new, part = (np.empty((n * h, rows), np.float32) for n in (3, 2, 1, 1))
            table.take(own, axis=1, out=x, mode="clip")
            np.matmul(into_gates, state, out=gates)
            gates += x[: 2 * h]
            _squash(gates)
            update, reset = gates[:h], gates[h:]
            np.matmul(into_new, np.multiply(reset, state, out=part), out=new)
            new += x[2 * h :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((own, state.T, update.T, reset.T, new.T))
            np.subtract(new, state, out=part)
            part *= update
            state = np.add(state, part, out=out[t])
        return out

    def learn(self, steps: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights from those of the states, back through time."""
        w, h = self.weights, HIDDEN
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        back, inputs = np.zeros_like(slope[0]), []
        for t in range(len(steps) - 1, -1, -1):
            own, state, update, reset, new = steps[t]
            back = back + slope[t]
            d_new = back * update * (1 - new * new)
            d_mixed = d_new @ w["new"].T
            d_gates = np.concatenate([back * (new - state) * update * (1 - update), d_mixed * state * reset * (1 - reset)], 1)
            grad["new"] += (reset * state).T @ d_new
            grad["gates"] += state.T @ d_gates
            inputs.append(np.concatenate([d_gates, d_new], 1))
            back = back * (1 - update) + d_mixed * reset + d_gates @ w["gates"].T
        # rows of the input table: sums over all places that read the same byte
        read = np.concatenate([step[0] for step in reversed(steps)])
        order = np.argsort(read, kind="stable")
        values, first = np.unique(read[order], return_index=True)
        grad["table"][values] = np.add.reduceat(np.concatenate(inputs)[order], first, axis=0)
        return grad


class LanguageModel:
    """Position-wise language probabilities of byte windows; fitted with `fit`, then only read."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.sides = (Reader(rng), Reader(rng))
        self.top = {"out": rng.normal(0, 0.3, (2 * HIDDEN, len(languages))).astype(np.float32), "bias": np.zeros(len(languages), np.float32)}

    def positions(self, data: np.ndarray, keep: tuple | None = None) -> np.ndarray:
        """Probabilities (steps, languages, rows) of bytes in (steps, rows)."""
        ahead = self.sides[0].read(data, keep and keep[0])
        behind = self.sides[1].read(data[::-1], keep and keep[1])[::-1]
        if keep:
            keep[2].append(np.concatenate([ahead, behind], 1).transpose(0, 2, 1))
        out = np.ascontiguousarray(self.top["out"].T)
        scores = out[:, :HIDDEN] @ ahead
        scores += out[:, HIDDEN:] @ behind
        scores += self.top["bias"][:, None]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def fit(self, data: np.ndarray, labels: np.ndarray, seed: int = 11) -> LanguageModel:
        """Adam on the cross-entropy of every position; `data` is (rows, WINDOW), a 0 byte is padding."""
        rng = np.random.default_rng(seed)
        every = [self.sides[0].weights, self.sides[1].weights, self.top]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()} for w in every]
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(data), BATCH)
            own, keep = data[pick].T, ([], [], [])
            slope = np.ascontiguousarray(self.positions(own, keep).transpose(0, 2, 1))
            slope[:, np.arange(BATCH), labels[pick]] -= 1
            slope *= (own != 0)[:, :, None] / np.float32(max(1, (own != 0).sum()))
            states = keep[2][0]
            d_states = slope @ self.top["out"].T
            top = {"out": np.einsum("tnh,tnc->hc", states, slope), "bias": slope.sum((0, 1))}
            grads = [self.sides[0].learn(keep[0], d_states[:, :, :HIDDEN]), self.sides[1].learn(keep[1], d_states[::-1, :, HIDDEN:]), top]
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for w, grad, moment in zip(every, grads, moments):
                for k, g in grad.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """(rows, languages): the summed probabilities of every byte of each row."""
        length = np.diff(offsets)
        windows = -(-length // WINDOW)
        row = np.repeat(np.arange(len(length)), windows)
        # each row starts a new window; what its last one lacks is 0
        read = np.zeros(len(row) * WINDOW, np.uint8)
        read[np.arange(len(data)) + np.repeat((np.cumsum(windows) - windows) * WINDOW - offsets[:-1], length)] = data
        read = read.reshape(-1, WINDOW)
        pooled = np.zeros((len(length), len(self.languages)))
        for a in range(0, len(row), ROWS):
            own = np.ascontiguousarray(read[a : a + ROWS].T)
            np.add.at(pooled, row[a : a + ROWS], np.einsum("tcn,tn->nc", self.positions(own), (own != 0).astype(np.float32)))
        return pooled

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most probable language of each text, as its index, and its share of the pooled probabilities.

        About a megabyte is read at a time. A longer text is cut between windows and its parts are added up.
        """
        data, offsets = text_bytes(column)
        pooled = np.zeros((len(column), len(self.languages)))
        for a, b in slices(offsets):
            for start in range(offsets[a], offsets[b], SLICE_BYTES):
                end = min(start + SLICE_BYTES, offsets[b])
                pooled[a:b] += self.pool(data[start:end], np.clip(offsets[a : b + 1], start, end) - start)
        total = pooled.sum(1)
        return pooled.argmax(1), np.where(total > 0, pooled.max(1) / np.maximum(total, 1e-9), 0.0)


def train(labelled: DataFrame) -> LanguageModel | None:
    """A model of the values of `lang`, from at most SAMPLE_TEXTS texts for each; None if there is no labelled text.

    Which texts and which SAMPLE_BYTES of each depends on a hash of the text. Rows with a null lang or text are left out.
    """
    code = F.xxhash64("text")
    some = labelled.where("lang is not null and length(text) > 0").select("lang", "text", code.alias("code"))
    place = 1 + F.pmod(F.shiftright("code", 20), F.greatest(F.length("text") - SAMPLE_BYTES // 2, F.lit(1)))
    parts = some.select("lang", "code", F.substring("text", place.cast("int"), F.lit(SAMPLE_BYTES)).alias("part"))
    ranked = parts.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("code", "part")))
    rows = sorted(ranked.where(F.col("n") <= SAMPLE_TEXTS).select("lang", "n", "part").collect())
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    data, labels = [], []
    by_language: dict[str, int] = {}
    for r in rows:
        raw = r["part"].encode()
        for k in range(0, len(raw), WINDOW):
            data.append(np.frombuffer(raw[k : k + WINDOW].ljust(WINDOW, b"\0"), np.uint8))
            labels.append(languages.index(r["lang"]))
            by_language[r["lang"]] = by_language.get(r["lang"], 0) + 1
    # languages weigh alike, however many windows each has
    most = max(by_language.values())
    labels = np.array(labels)
    again = np.concatenate([np.resize(np.flatnonzero(labels == k), most) for k in range(len(languages))])
    return LanguageModel(languages).fit(np.array(data)[again], labels[again])


def identify(texts: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score for every row of `texts`; other columns are never read.

    A null text and one without a letter get `UNKNOWN` and score 0, as does every text when there is no model.
    Repeated rows give repeated results and an empty table none.
    """
    rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = shared.value.predict(batch.column(1))
            known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            names = [shared.value.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.clip(np.where(known, score, 0.0), 0, 1))], names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_a_language(documents: DataFrame, certain: float = 0.5) -> DataFrame:
    """`documents` without texts that have no letter, or whose pooled probability stays below `certain` for every language.

    The model is fitted on the labelled rows of `documents` itself; without any, only texts without a letter go.
    """
    model = train(documents)
    found = identify(documents, model)
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    return without(documents, stage(found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < certain)).select("doc_id"), "no_language"))

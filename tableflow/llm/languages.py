"""Language identification with a small byte convolutional network.

Filters of several widths slide over the bytes of fixed-length windows; each filter's
greatest response in a window feeds a softmax over the languages. The network is trained in
numpy on windows of labelled texts and applied to every window of a text, whose
probabilities are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableflow.llm.texts import add_text_columns
from tableflow.llm.words import text_bytes

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH = 64
# Labelled texts used for training, per language; each gives one window.
TRAINING_TEXTS = 1000
UNKNOWN = "und"


class ByteNetwork:
    """Weights of the network; ``filters[i]`` is indexed by offset, byte and filter."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [
            random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS
        ]
        pooled = FILTERS * len(WIDTHS)
        self.weights = random.normal(0, 0.2, (pooled, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _tables(self) -> tuple[list[list[np.ndarray]], float]:
        """Filters as 16-bit tables indexed by two bytes at a time, and their scale.

        Looking up whole rows of 32 bytes is several times faster than rows of floats.
        """
        most = max(np.abs(bank).max(axis=(1, 2)).sum() for bank in self.filters)
        scale = 30_000 / max(float(most), 1e-6)
        tables = []
        for bank in self.filters:
            steps = [
                (bank[j][:, None] + bank[j + 1][None]).reshape(-1, FILTERS)
                for j in range(0, len(bank) - 1, 2)
            ]
            steps += [bank[-1]] if len(bank) % 2 else []
            tables.append([np.round(t * scale).astype(np.int16) for t in steps])
        return tables, scale

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of windows given as rows of bytes."""
        tables, scale = self._tables()
        out = np.zeros((len(windows), len(self.languages)), np.float32)
        for low in range(0, len(windows), BATCH):
            single = np.ascontiguousarray(windows[low : low + BATCH].T).astype(np.intp)
            pairs = (single[:-1] << 8) | single[1:]
            pooled = []
            for width, steps in zip(WIDTHS, tables, strict=True):
                n = WINDOW_BYTES - width + 1
                total = np.take(steps[0], pairs[:n], axis=0, mode="clip")
                for j, table in enumerate(steps[1:], 1):
                    index = single if len(table) == 256 else pairs
                    total += np.take(table, index[2 * j : 2 * j + n], axis=0, mode="clip")
                pooled.append(total.max(axis=0))
            active = np.maximum(np.concatenate(pooled, 1), 0) / np.float32(scale)
            out[low : low + BATCH] = self._softmax(active)
        return out

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights + self.bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 7):
        """Minimise the cross-entropy with Adam; texts are cut at random to learn short ones."""
        random = np.random.default_rng(seed)
        params = [*self.filters, self.weights, self.bias]
        first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for low in range(0, len(order), BATCH):
                own = order[low : low + BATCH]
                x = windows[own].astype(np.int64)
                cut = np.where(random.random(len(own)) < 0.5, WINDOW_BYTES, random.integers(8, WINDOW_BYTES, len(own)))
                x[np.arange(WINDOW_BYTES) >= cut[:, None]] = 0
                step += 1
                for p, g, m, v in zip(params, self._gradients(x, labels[own]), first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        pooled, places = [], []
        for width, bank in zip(WIDTHS, self.filters, strict=True):
            n = WINDOW_BYTES - width + 1
            total = sum(np.take(bank[j], x[:, j : j + n], axis=0) for j in range(width))
            places.append(total.argmax(axis=1))
            pooled.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
        pooled = np.concatenate(pooled, 1)
        active = np.maximum(pooled, 0)
        error = self._softmax(active)
        error[np.arange(len(x)), labels] -= 1
        error /= len(x)
        back = (error @ self.weights.T) * (pooled > 0)
        grads = []
        rows, columns = np.arange(len(x))[:, None], np.arange(FILTERS)[None]
        for i, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
            grad = np.zeros_like(self.filters[i])
            for j in range(width):
                np.add.at(grad[j], (x[rows, place + j], columns), back[:, i * FILTERS : (i + 1) * FILTERS])
            grads.append(grad)
        return [*grads, active.T @ error, error.sum(axis=0)]


def cut_windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts as rows of bytes, and the text of each row.

    Windows overlap by the widest filter less one, so that no position is missed; ASCII
    letters are lower-cased and the last window of a text is filled with zeros.
    """
    step = WINDOW_BYTES - max(WIDTHS) + 1
    length = np.diff(offsets)
    count = np.maximum(1, -(-(length - max(WIDTHS) + 1) // step))
    text_of = np.repeat(np.arange(len(length)), count)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(count) - count, count)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    start = offsets[text_of] + nth * step
    padded = np.concatenate([lower[raw], np.zeros(WINDOW_BYTES, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[start]
    rows[np.arange(WINDOW_BYTES) >= (offsets[text_of + 1] - start)[:, None]] = 0
    return rows, text_of


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """A network trained on at most ``most`` texts of every language in ``labelled``.

    Texts are chosen by hash and give one window each from a hashed place. Rows without a
    language or text teach nothing; None if no row is left.
    """
    room = F.greatest(F.length(text) - WINDOW_BYTES, F.lit(0)) + 1
    place = F.pmod(F.xxhash64(F.lit(1), text), room).cast("int") + 1
    order = Window.partitionBy("lang").orderBy("draw", "part")
    chosen = (
        labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
        .select(
            F.col(lang).alias("lang"),
            F.xxhash64(text).alias("draw"),
            F.col(text).substr(place, F.lit(WINDOW_BYTES)).alias("part"),
        )
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= most)
        .orderBy("lang", "n")
        .toPandas()
    )
    if chosen.empty:
        return None
    languages, labels = np.unique(chosen["lang"].to_numpy(str), return_inverse=True)
    rows, text_of = cut_windows(*text_bytes(pa.array(chosen["part"], pa.string())))
    first = np.searchsorted(text_of, np.arange(len(labels)))
    return ByteNetwork(languages.tolist()).fit(rows[first], labels)


def has_letters(text: Column | str) -> Column:
    """Whether a text holds any letter; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, network: ByteNetwork | None, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document with lang_pred and score, its mean probability.

    Every window of the whole text counts by its length. A text that is null or has no
    letters, and every text if there is no network, is ``und`` with score 0.
    """
    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        raw, offsets = text_bytes(part.column(text))
        known = part.column("_letters").to_numpy(zero_copy_only=False)
        if network is None or not len(known):
            return [pa.array([UNKNOWN] * len(known), pa.string()), pa.array(np.zeros(len(known)))]
        rows, text_of = cut_windows(raw, offsets)
        weight = np.maximum((rows != 0).sum(axis=1), 1)[:, None]
        total = np.add.reduceat(network.probabilities(rows) * weight, np.searchsorted(text_of, np.arange(len(known))))
        share = total / np.add.reduceat(weight, np.searchsorted(text_of, np.arange(len(known))))
        best = share.argmax(axis=1)
        names = np.array([*network.languages, UNKNOWN], object)
        score = np.minimum(share[np.arange(len(known)), best], 1).astype(float)
        return [
            pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
            pa.array(np.where(known, score, 0.0)),
        ]

    rows = docs.select(*dict.fromkeys([*keep, text]), has_letters(text).alias("_letters"))
    return add_text_columns(rows, text, keep, "lang_pred string, score double", predict, ["_letters"])

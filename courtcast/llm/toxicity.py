"""Score texts for toxicity with a small convolutional network, trained here in numpy.

A word's embedding is the sum of hashed vectors for the word and its first letters, so that new
endings of a known stem are recognised. Filters over one, two and three neighbouring words slide
over the whole text, each filter keeps its largest response, and a logistic layer turns these into
a score from 0 to 1. Thresholds are calibrated by language on labelled texts that training left
out; the score itself sees nothing but the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.common import read_table, text_groups

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)  # letters of a word's beginning that have vectors of their own
WIDTHS = (1, 2, 3)
OVERHANG = max(WIDTHS) - 1


def _features(words: list[str], buckets: int) -> np.ndarray:
    """Hash buckets of each word and of its stems: one row per word. Row 0 stands for no word."""
    found = np.zeros((len(words) + 1, 1 + len(STEMS)), np.int32)
    for column, letters in enumerate((None, *STEMS)):
        hashes = (xxhash.xxh64_intdigest(w[:letters], letters or 0) % (buckets - 1) + 1 for w in words)
        found[1:, column] = np.fromiter(hashes, np.int32, len(words))
    return found


def _codes(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, each text's words as their numbers from 1, and where each text starts.

    A text ends with as many zeros as the widest filter needs, so short texts have windows too. The
    windows that start at the last ``OVERHANG`` zeros reach into the next text and never count.
    """
    numbers: dict[str, int] = {}
    codes, starts = [], []
    for text in texts:
        starts.append(len(codes))
        codes.extend(numbers.setdefault(w, len(numbers) + 1) for w in WORD.findall(text.lower()))
        codes.extend([0] * max(WIDTHS))
    return list(numbers), np.array(codes, dtype=np.int32), np.array(starts, dtype=np.int64)


@dataclass
class ConvolutionalClassifier:
    """The network's weights, and ``thresholds`` by language with ``threshold`` for all others."""

    buckets: int = 1 << 17
    size: int = 8
    filters: int = 8
    seed: int = 5
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def __post_init__(self):
        draw = np.random.default_rng(self.seed)
        self.words = draw.normal(0, 0.1, (self.buckets, self.size)).astype(np.float32)
        self.words[0] = 0
        taps = sum(WIDTHS)
        self.taps = draw.normal(0, 0.5, (taps, self.size, self.filters)).astype(np.float32)
        self.shift = np.zeros((len(WIDTHS), self.filters), np.float32)
        self.out = draw.normal(0, 0.5, (len(WIDTHS), self.filters)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _responses(self, vectors: np.ndarray, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Per width, each filter's response at each place."""
        tap = 0
        for k, width in enumerate(WIDTHS):
            total = np.tile(self.shift[k], (len(codes), 1))
            for j in range(width):
                total[: len(codes) - j] += (vectors @ self.taps[tap])[codes[j:]]
                tap += 1
            yield total

    def scores(self, texts: list[str]) -> np.ndarray:
        words, codes, starts = _codes(texts)
        vectors = self.words[_features(words, self.buckets)].sum(1)
        logit = np.full(len(texts), self.bias[0], np.float64)
        ends = np.append(starts[1:], len(codes)) - OVERHANG
        stretches = np.stack([starts, ends], 1).ravel()  # texts, and between them what doesn't count
        for k, places in enumerate(self._responses(vectors, codes)):
            logit += np.maximum(np.maximum.reduceat(places, stretches)[::2], 0) @ self.out[k]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 5, batch: int = 128) -> None:
        """Adagrad on the logistic loss. Only the places that win a filter's maximum get gradients."""
        draw = np.random.default_rng(self.seed)
        # Both labels weigh the same in total, so that 0.5 separates them also where one is rare.
        share = np.clip(labels.mean(), 0.01, 0.99)
        weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        names = ("words", "taps", "shift", "out", "bias")
        squares = {n: np.full_like(getattr(self, n), 1e-6) for n in names}
        squares["words"] = np.full(self.buckets, 1e-6, np.float32)

        def step(name: str, gradient: np.ndarray, rate: float = 0.05) -> None:
            squares[name] += gradient**2
            getattr(self, name)[...] -= rate * gradient / np.sqrt(squares[name])

        words, codes, starts = _codes(texts)
        features = _features(words, self.buckets)
        each = np.split(codes, starts[1:])
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                part = order[at : at + batch]
                used, places = np.unique(np.concatenate([[0], *(each[i] for i in part)]), return_inverse=True)
                lengths = np.array([len(each[i]) for i in part])
                self._step(
                    features[used],
                    places[1:],
                    np.cumsum(lengths) - lengths,
                    labels[part],
                    weights[part],
                    step,
                    squares["words"],
                )

    def _step(
        self,
        features: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        step: Callable[[str, np.ndarray], None],
        word_squares: np.ndarray,
    ) -> None:
        """One batch: rows of ``features`` are its words, ``codes`` its texts as row numbers."""
        vectors = self.words[features].sum(1)
        ends = np.append(starts[1:], len(codes)) - OVERHANG
        best, peaks = [], []
        for places in self._responses(vectors, codes):
            columns = np.ascontiguousarray(places.T)
            peak = np.stack([a + columns[:, a:b].argmax(1) for a, b in zip(starts, ends)])
            peaks.append(peak)
            best.append(np.maximum(np.take_along_axis(places, peak, 0), 0))
        logit = self.bias[0] + sum(b @ o for b, o in zip(best, self.out))
        error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) * weights / len(labels)).astype(np.float32)

        to_vectors = np.zeros_like(vectors)
        to_taps, to_shift, to_out = map(np.zeros_like, (self.taps, self.shift, self.out))
        tap = 0
        for k, width in enumerate(WIDTHS):
            to_out[k] = error @ best[k]
            slope = error[:, None] * self.out[k] * (best[k] > 0)
            to_shift[k] = slope.sum(0)
            for j in range(width):
                at = peaks[k] + j
                seen = vectors[codes[at]]  # text, filter, size
                to_taps[tap] = np.einsum("tfs,tf->sf", seen, slope)
                np.add.at(to_vectors, codes[at], slope[:, :, None] * self.taps[tap].T)
                tap += 1
        for name, gradient in (("taps", to_taps), ("shift", to_shift), ("out", to_out), ("bias", error.sum())):
            step(name, gradient)
        used = np.flatnonzero(np.abs(to_vectors).sum(1))
        used = used[used > 0]
        rows, gradient = features[used].ravel(), np.repeat(to_vectors[used], features.shape[1], 0)
        np.add.at(word_squares, rows, (gradient**2).mean(1))
        np.add.at(self.words, rows, -0.05 * gradient / np.sqrt(word_squares[rows])[:, None])

    def calibrate(self, texts: list[str], labels: np.ndarray, langs: list[str | None]) -> None:
        """Per language, the threshold with the best F1 on these texts. Languages with fewer than
        five texts of either label use the threshold of all texts together."""
        scores = np.concatenate([self.scores(g) for g in text_groups(texts)])
        self.threshold = _best_threshold(scores, labels)
        langs = np.array([x or "" for x in langs])
        for lang in sorted(set(langs) - {""}):
            mine = labels[langs == lang]
            if min(mine.sum(), len(mine) - mine.sum()) >= 5:
                self.thresholds[lang] = _best_threshold(scores[langs == lang], mine)


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Middle of the gap below the score at which F1 is best; 0.5 without positive labels."""
    if not labels.any():
        return 0.5
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + labels.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores can't be told apart
    at = int(np.argmax(f1))
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0)) / 2)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    doc_id: str = "doc_id",
    label: str = "toxic",
    seed: int = 5,
) -> ConvolutionalClassifier:
    """Fit on the labelled documents: about ``max_rows`` of them at most, chosen by a hash of the id.

    Every fifth chosen text calibrates the thresholds instead. Labels other than 0 and 1 are left
    out. Without any labelled text the classifier scores by its starting weights.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    known = known.groupBy(doc_id).agg(F.max(label).cast("int").alias("_label"))
    parts = 1 << 20
    keep = min(parts, parts * max_rows // max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(parts)) < keep)
    # The sample is bounded by max_rows, so it is safe to broadcast and to gather here.
    rows = (
        documents.select(doc_id, "text", "lang")
        .join(F.broadcast(chosen), doc_id)
        .select(F.col(doc_id).alias("id"), "text", "lang", "_label")
        .toPandas()
        .sort_values("id", kind="stable")
    )
    model = ConvolutionalClassifier(seed=seed)
    if rows.empty:
        return model
    texts, target = [t or "" for t in rows["text"]], rows["_label"].to_numpy(np.float32)
    check = np.arange(len(rows)) % 5 == 4
    model.fit([t for t, c in zip(texts, check) if not c], target[~check])
    if check.any():
        langs = [x for x, c in zip(rows["lang"], check) if c]
        model.calibrate([t for t, c in zip(texts, check) if c], target[check], langs)
    return model


def toxicity(spark: SparkSession, model: ConvolutionalClassifier, text: str = "text") -> Column:
    """The score of each whole text, from 0 to 1. NULL scores like the empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [shared.value.scores(group) for group in text_groups(batch)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text)


def language_threshold(model: ConvolutionalClassifier, lang: str = "lang") -> Column:
    """The calibrated threshold of each row's language."""
    if not model.thresholds:
        return F.lit(model.threshold)
    known = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
    return F.coalesce(F.get(F.array(known), F.lit(0))[F.col(lang)], F.lit(model.threshold))


def drop_toxic(documents: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> DataFrame:
    """``documents`` without those that score at or above their language's threshold.

    All columns pass through; texts that are NULL or empty are judged like any other.
    """
    model = train_classifier(documents, labels, max_rows)
    score = toxicity(documents.sparkSession, model)
    rows = documents.select(F.struct("*").alias("row"), score.alias("score"))
    threshold = language_threshold(model, "row.lang")
    return rows.where(F.col("score") < threshold).select("row.*")


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model that never saw a fifth of the labels.

    ``held_out`` marks the documents whose labels were kept from training, so that comparing
    ``predicted`` with them measures the classifier; ``threshold`` is the language's own.
    """
    documents = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    model = train_classifier(documents, labels)
    scored = documents.select("doc_id", "lang", toxicity(spark, model).alias("score"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        language_threshold(model).alias("threshold"),
    )

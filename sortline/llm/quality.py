"""Document quality from a conditional random field over lines.

Each line is good or bad. A linear-chain conditional random field scores it by its own
shape and that of the lines before and after it, and by the label of the line before.
A document's quality follows from its lines' marginal probabilities of being good,
weighted by their lengths.

Only documents are labelled, so lines first take over their document's label. A first
fit without the chain then tells which lines of a bad document look like those of good
ones, and these count as good in the final fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortline.llm.points import chunks, code_points, table
from sortline.llm.rows import ROW, pack
from sortline.session import materialize, ship_package

FEATURES = 12
BINS = 8
# Bounds of the sample for fitting. Its documents are whole: once they have so many lines,
# no further one is added.
SAMPLE_DOCUMENTS = 10_000
SAMPLE_LINES = 250_000


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures for each line, and the line's length; an empty text has one empty line."""
    points, _ = code_points([text + "\n"])
    starts = np.concatenate([[0], np.flatnonzero(points == 10)[:-1] + 1])
    count = lambda marks: np.add.reduceat(marks.astype(np.int64), starts)
    space = table(str.isspace)[points]
    letters, digits = table(str.isalpha)[points], table(str.isdigit)[points]
    symbol = ~(letters | digits | space)
    shown, n_letters, n_symbols = count(~space), count(letters), count(symbol)
    some = np.maximum(shown, 1)
    lines = text.split("\n")
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    seen: set[str] = set()
    repeated = []
    for line in lines:
        repeated.append(line in seen)
        seen.add(line)
    features = np.column_stack([
        np.log1p(shown),
        np.log1p(n_words),
        shown / np.maximum(n_words, 1),
        n_letters / some,
        count(table(str.isupper)[points]) / np.maximum(n_letters, 1),
        count(digits) / some,
        n_symbols / some,
        count(symbol & np.append(symbol[1:], False)) / some,
        distinct / np.maximum(n_words, 1),
        repeated,
        [line.rstrip()[-1:] in ".!?:;\"')" for line in lines],
        np.full(len(lines), np.log1p(len(lines))),
    ])
    return features.astype(np.float32), shown


def pair_terms(before: np.ndarray, after: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Probabilities of the four label pairs of two neighbours, given their log-odds."""
    zero = np.zeros_like(before)
    terms = np.stack([zero + links[0], after + links[1], before + links[2], before + after + links[3]])
    terms = np.exp(terms - terms.max(axis=0))
    return terms / terms.sum(axis=0)


def side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orders the lines of several chains: all first lines, then all second ones, and so on.

    Returns the order and how many chains have a first, a second, ... line. Longer chains
    come first, so the chains that go on are the first of each run, without any padding.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.lexsort((np.repeat(rank, lengths), place)), np.bincount(place)


def neighbours(live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all pairs of lines that follow each other, for lines side by side."""
    after = np.arange(live[0], live.sum())
    return after - np.repeat(live[:-1], live[1:]), after


def chain_odds(own: np.ndarray, live: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of "good" for the lines of chains side by side.

    ``links`` are the scores of the label pairs bad-bad, bad-good, good-bad and
    good-good. The marginal log-odds of a line are the sum of both results.
    """
    forward, backward = own.copy(), np.zeros_like(own)
    starts = np.cumsum(live) - live
    for before, at, n in zip(starts[:-1], starts[1:], live[1:]):
        x = forward[before : before + n]
        forward[at : at + n] += np.logaddexp(links[1], x + links[3]) - np.logaddexp(links[0], x + links[2])
    for before, at, n in zip(starts[-2::-1], starts[:0:-1], live[:0:-1]):
        x = own[at : at + n] + backward[at : at + n]
        backward[before : before + n] = np.logaddexp(links[2], x + links[3]) - np.logaddexp(links[0], x + links[1])
    return forward, backward


def line_scores(weights: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The sum of each line's weights."""
    total = np.zeros(len(places))
    for column in places.T:
        total += weights[column]
    return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class LineField:
    """Fitted parameters: bin edges, weights of binned features, label-pair scores, calibration."""

    edges: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    scale: np.ndarray

    def places(self, features: np.ndarray) -> np.ndarray:
        """Each line's weight numbers: its own bins and those of its neighbours."""
        bins = np.stack([np.searchsorted(e, features[:, i]) for i, e in enumerate(self.edges)], axis=1)
        outside = np.full((1, FEATURES), BINS)
        around = np.concatenate([outside, bins, outside])
        each = np.concatenate([around[1:-1], around[:-2], around[2:]], axis=1)
        return each + np.arange(3 * FEATURES) * (BINS + 1)

    def good_lines(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """Each line's marginal probability of being good."""
        lengths = np.array([len(c) for c in chains])
        order, live = side_by_side(lengths)
        own = np.concatenate([line_scores(self.weights, self.places(chain)) for chain in chains])
        forward, backward = chain_odds(own[order], live, self.links)
        good = np.empty(len(order))
        good[order] = sigmoid(forward + backward)
        return np.split(good, np.cumsum(lengths)[:-1])

    def scores(self, texts: list[str]) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        if not texts:
            return np.zeros(0)
        measured = [line_features(t) for t in texts]
        marginals = self.good_lines([f for f, _ in measured])
        share = np.array([np.average(m, weights=n + 1) for m, (_, n) in zip(marginals, measured)])
        return sigmoid(self.scale[0] + self.scale[1] * share)


def ascend(parameters: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Adam on a gradient to be followed upwards."""
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, steps + 1):
        g = gradient(parameters)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        parameters = parameters + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return parameters


def fit_field(chains: list[np.ndarray], sizes: list[np.ndarray], good: np.ndarray) -> LineField:
    """Fits the field to documents' line features, line lengths and labels (1 is good).

    Without any document every text scores 0.5.
    """
    if not chains:
        return LineField(np.zeros((FEATURES, BINS - 1)), np.zeros(3 * FEATURES * (BINS + 1)), np.zeros(4), np.zeros(2))
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(np.concatenate(chains), quantiles, axis=0).T
    field = LineField(edges, np.zeros(3 * FEATURES * (BINS + 1)), np.zeros(4), np.array([0.0, 1.0]))
    lengths = np.array([len(c) for c in chains])
    order, live = side_by_side(lengths)
    document = np.repeat(np.arange(len(chains)), lengths)[order]
    places = np.concatenate([field.places(c) for c in chains])[order]
    labels = good[document].astype(float)
    # Both labels count alike, however rare bad documents are.
    balance = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))[document]
    before, after = neighbours(live)
    n = len(labels)

    def gradient(parameters: np.ndarray, chained: bool) -> np.ndarray:
        weights, links = parameters[:-4], parameters[-4:] * chained
        own = line_scores(weights, places)
        forward, backward = chain_odds(own, live, links) if chained else (own, 0.0)
        off = (labels - sigmoid(forward + backward)) * balance
        by_weight = np.bincount(places.ravel(), np.repeat(off, places.shape[1]), len(weights))
        by_link = np.zeros(4)
        if chained:
            pairs = pair_terms(forward[before], (own + backward)[after], links)
            kind = (2 * labels[before] + labels[after]).astype(int)
            by_link = np.bincount(kind, balance[after], 4) - pairs @ balance[after]
        return np.concatenate([by_weight, by_link]) / n - 1e-4 * parameters

    start = np.zeros(len(field.weights) + 4)
    alone = ascend(start, lambda p: gradient(p, False), 100, 0.1)
    looks_good = line_scores(alone[:-4], places) > 0
    relabelled = np.where((good[document] == 0) & looks_good, 1.0, labels)
    # A bad document without any bad-looking line keeps its label on all lines.
    bad_lines = np.bincount(document, 1 - relabelled)
    labels = np.where(bad_lines[document] == 0, labels, relabelled)
    fitted = ascend(alone, lambda p: gradient(p, True), 100, 0.05)
    field.weights, field.links = fitted[:-4], fitted[-4:]

    share = np.array([np.average(m, weights=s + 1) for m, s in zip(field.good_lines(chains), sizes)])
    inputs = np.column_stack([np.ones(len(share)), share])
    field.scale = ascend(field.scale, lambda p: (good - sigmoid(inputs @ p)) @ inputs / len(good), 2000, 0.05)
    return field


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LineField:
    """Fits the field to a repeatable sample of the labelled documents.

    ``labels`` has ``doc_id`` and a label of 0 or 1; null labels are left out. At most
    ``sample`` whole documents are used, and none is added once they have ``sample_lines``
    lines. Their measures, not their texts, reach the driver.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("features binary, sizes binary")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = [(f.tobytes(), s.tobytes()) for f, s in map(line_features, texts)]
        return pd.DataFrame(rows, columns=["features", "sizes"])

    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    chosen = known.dropna().distinct().orderBy(F.xxhash64("id"), "id", "good").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The running sum sees one small row for each document of the sample.
    earlier = Window.orderBy(F.xxhash64("id"), "id", "good").rowsBetween(Window.unboundedPreceding, -1)
    chosen = (
        texts.select("id", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("lines"))
        .join(F.broadcast(chosen), "id")
        .groupBy("id", "good")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("earlier", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
        .where(F.col("earlier") < sample_lines)
        .select("id", "good")
    )
    rows = (
        texts.join(F.broadcast(materialize(chosen, "quality-sample")), "id")
        .select("id", "good", measure("text").alias("lines"))
        .select("id", "good", "lines.*")
        .toPandas()
        .sort_values(["id", "good", "features"])
    )
    chains = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in rows["features"]]
    return fit_field(chains, [np.frombuffer(sizes, np.int64) for sizes in rows["sizes"]], rows["good"].to_numpy())


def score_quality(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """Each row, packed, with its ``score`` from 0 to 1; a null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0), *[field.scores(part) for _, part in chunks(texts)]]))

    return pack(docs, text=F.col(text_col)).select(ROW, score("text").alias("score"))

"""Toxicity scores by weak supervision.

Many voters look at a text: words of a lexicon, word stems that labelled toxic
texts share, and patterns such as shouting.  A generative model estimates how
often each voter fires on toxic and on clean texts and how far voters repeat each
other, and turns their votes into posterior labels.  A linear classifier trained
on these labels scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.words import continues, letters_and_digits, span_hashes, text_slices, word_spans

# Plain insults, so that a few labels are enough to start with.
LEXICON = "idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown imbecile filth vermin".split()
STEM_BYTES = (4, 5, 6, 8)
REPEATED_MARKS, SHOUTING = np.uint64(1), np.uint64(2)

# The training sample: at most so many labelled texts, those with the lowest hash of their identifier.
TOXIC_TEXTS = 1_000
CLEAN_TEXTS = 3_000
VOTERS = 200
GOLD_ACCURACY = 0.98

_IS_MARK = np.isin(np.arange(256), [ord("!"), ord("?")])
_IS_CAPITAL = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1)])


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, stems and patterns of each text, and the rows they stand in, with repeats."""
    starts, ends, first = word_spans(letters_and_digits(data), offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    longer = [np.flatnonzero(ends - starts > n) for n in STEM_BYTES]
    spans = np.concatenate([starts, *(starts[at] for at in longer)])
    stops = np.concatenate([ends, *(starts[at] + n for at, n in zip(longer, STEM_BYTES))])
    capitals = np.concatenate([[0], np.cumsum(_IS_CAPITAL[data])])
    shouted = rows[(ends - starts > 3) & (capitals[ends] - capitals[starts] == ends - starts)]
    marks = np.flatnonzero(_IS_MARK[data[:-1]] & _IS_MARK[data[1:]] & continues(data, offsets)[1:])
    marked = np.searchsorted(offsets, marks, side="right") - 1
    features = np.concatenate([span_hashes(data, spans, stops), np.full(len(shouted), SHOUTING), np.full(len(marked), REPEATED_MARKS)])
    return features, np.concatenate([rows, *(rows[at] for at in longer), shouted, marked])


def _lexicon_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(LEXICON).encode(), np.uint8)
    starts, ends, _ = word_spans(letters_and_digits(data), np.array([0, len(data)]))
    return span_hashes(data, starts, ends)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability that each text is toxic, given the votes and a given label of ``GOLD_ACCURACY``.

    Expectation maximisation estimates each voter's rate of firing on either kind of
    text.  A voter counts less the more it correlates with others once the kind of
    text is known.
    """
    gold = np.where(labels == 1, 1, -1) * np.log(GOLD_ACCURACY / (1 - GOLD_ACCURACY))
    toxic = _sigmoid(gold)
    for _ in range(rounds):
        prior = toxic.mean()
        fires = [(votes.T @ part + 0.5 * votes.mean(0) + 0.01) / (part.sum() + 0.52) for part in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, fires[0]) - np.outer(1 - toxic, fires[1])
        rest /= np.maximum(np.sqrt((rest**2).sum(0)), 1e-9)
        weight = 1 / np.maximum(((rest.T @ rest) ** 2).sum(0), 1)
        on, off = np.log(fires[0] / fires[1]), np.log((1 - fires[0]) / (1 - fires[1]))
        toxic = _sigmoid(np.log(prior / (1 - prior)) + gold + votes @ (weight * (on - off)) + (weight * off).sum())
    return toxic


@dataclass
class ToxicityModel:
    """A linear classifier over the presence of features, sorted by their hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        # Most features of a text are in no model; 16 bits of the hash tell so for nearly all.
        self.known = np.zeros(1 << 16, bool)
        self.known[self.features >> np.uint64(48)] = True

    def score(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; null and empty texts get that of a text without any feature."""
        total = np.full(len(column), self.bias)
        for row, data, offsets in text_slices(column):
            features, rows = text_features(data, offsets)
            known = np.flatnonzero(self.known[features >> np.uint64(48)])
            features, rows = features[known], rows[known]
            place = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            same = self.features[place] == features
            once = np.unique(rows[same] * len(self.features) + place[same])
            np.add.at(total, row + once // len(self.features), self.weights[once % len(self.features)])
        return _sigmoid(total)


def fit(texts: list[np.ndarray], labels: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Train on the distinct features of labelled texts; ``toxic_share`` is that of all labels.

    Without a toxic or a clean text only the lexicon counts.
    """
    lexicon = np.unique(_lexicon_hashes())
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(lexicon, np.full(len(lexicon), 4.0), -3.0)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    features, inverse = np.unique(np.concatenate(texts), return_inverse=True)
    toxic, clean = (np.bincount(inverse, labels[rows] == kind, len(features)) for kind in (1, 0))
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()
    share = (toxic + clean) / len(labels)
    surprise = (toxic / n_toxic - clean / n_clean) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean) + 1e-9)
    surprise[toxic < 3] = -1
    # Lexicon words and patterns vote always, stems if toxic texts have them far more often.
    always = np.isin(features, np.concatenate([lexicon, [SHOUTING, REPEATED_MARKS]]))
    surprise[always] = np.inf
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:VOTERS])
    chosen = chosen[surprise[chosen] > 3]
    if not len(chosen):
        return ToxicityModel(lexicon, np.full(len(lexicon), 4.0), -3.0)
    column = np.full(len(features), -1)
    column[chosen] = np.arange(len(chosen))
    hit = column[inverse] >= 0
    votes = np.zeros((len(texts), len(chosen)))
    votes[rows[hit], column[inverse[hit]]] = 1

    target = posterior_labels(votes, labels)
    inputs = np.column_stack([votes, np.ones(len(votes))])
    ridge = np.diag([0.3] * len(chosen) + [1e-6])
    weights = np.zeros(len(chosen) + 1)
    for _ in range(25):
        p = _sigmoid(inputs @ weights)
        weights += np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + ridge, inputs.T @ (target - p) - ridge @ weights)
    # The sample holds a larger share of toxic texts than the corpus.
    shift = np.log(toxic_share / (1 - toxic_share)) - np.log(n_toxic / n_clean)
    return ToxicityModel(features[chosen], weights[:-1], float(weights[-1] + min(shift, 0)))


def held_out(id_column: str = "doc_id"):
    """One document in five is never trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled documents that are not held out.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); rows with a null
    in these, and all but one label of a document, are left out.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r.n for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    ranked = usable.orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = ranked.where("toxic = 1").limit(TOXIC_TEXTS).union(ranked.where("toxic = 0").limit(CLEAN_TEXTS))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column("text"), 1):
                found.append(np.unique(text_features(data, offsets)[0]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    table = rows.mapInArrow(features, "toxic int, features binary").toArrow()
    texts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("features")]
    total = sum(counts.values())
    return fit(texts, np.array(table.column("toxic").to_pylist(), np.int64), counts.get(1, 0) / total if total else 0.0)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) per row of ``docs``.

    Only the text decides.  Null and empty texts are scored like a text without any
    sign of toxicity.  Repeated rows stay; other columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(model.score(batch.column("text")))], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more, all columns unchanged."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(pa.array(texts, pa.large_string(), from_pandas=True)) < threshold)

    return docs.where(clean("text"))

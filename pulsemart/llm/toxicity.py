"""A convolutional text classifier for toxicity, trained on all labelled texts where they lie.

A word's input is the sum of two hashed embeddings, of the whole word and of its first bytes. Filters
of several widths run over the words, and each keeps its highest response in the text. Language,
source and ids are never inputs.

Every pass over the texts is a Spark job: each task descends from the same model through its own part
of the texts, and what the tasks changed is averaged into the next model. Only models, whose size is
fixed, and counts of scores reach Spark's driver. Thresholds are set apart for each language on
held-back rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.llm.tables import documents, stored
from pulsemart.llm.words import slices, split_words

BUCKETS = 1 << 17
STEM_BYTES = 4
DEPTH, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
EPOCHS, BATCH, RATE = 6, 64, 0.05
#: Of the labelled texts, one part in so many sets the thresholds; all others train the model.
HELD_BACK = 5
#: Logits are counted in steps of this size to set the thresholds.
STEP = 0.01
#: The score at which a text counts as toxic where nothing else is set.
THRESHOLD = 0.7
#: Bits that mark ids with labels, 17 MB once broadcast. The more are set, the more texts without labels are moved.
MARKS = 1 << 26
#: Filters, weights and bias. They follow the embeddings in the rows of a model.
SHAPES = [*((w, DEPTH, FILTERS) for w in WIDTHS), (FILTERS * len(WIDTHS),), (1,)]
SHARED_ROWS = -(-sum(map(prod, SHAPES)) // DEPTH)


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two buckets of each word, and where the words of each text begin."""
    words = split_words(texts)
    whole = words.codes(lower=True)
    stems = words._replace(ends=np.minimum(words.ends, words.starts + STEM_BYTES)).codes(seed=1, lower=True)
    half = np.uint64(BUCKETS // 2)
    return np.stack([whole % half, stems % half + half], axis=1).astype(np.int32), words.bounds


def _spaced(inputs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put empty words after each text, which keep filters from reaching into the next. Also returns where texts start."""
    counts = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(counts)) * max(WIDTHS)
    out = np.full((len(inputs) + len(counts) * max(WIDTHS), 2), BUCKETS, np.int32)
    out[np.arange(len(inputs)) + np.repeat(starts - bounds[:-1], counts)] = inputs
    return out, starts


class Model(NamedTuple):
    embeddings: np.ndarray  # buckets, and zeros for an empty word, x depth
    filters: list[np.ndarray]  # for each width: width x depth x filters
    weights: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float]  # by language

    def responses(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Of each width, every filter's response at every word; what lies beyond the end is zero."""
        words = self.embeddings[inputs].sum(axis=1)
        out = []
        for kernel in self.filters:
            total = words @ kernel[0]
            for i in range(1, len(kernel)):
                total[:-i] += words[i:] @ kernel[i]
            out.append(total)
        return out

    def scores(self, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of several texts at once."""
        spaced, starts = _spaced(inputs, bounds)
        pooled = [np.maximum.reduceat(x, starts, axis=0) for x in self.responses(spaced)] if len(starts) else []
        pooled = np.maximum(np.hstack(pooled), 0) if pooled else np.zeros((0, len(self.weights)))
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0])))


def _shared(rows: np.ndarray) -> list[np.ndarray]:
    """Filters, weights and bias as views of their rows."""
    rest, parts = rows.reshape(-1), []
    for shape in SHAPES:
        parts.append(rest[: prod(shape)].reshape(shape))
        rest = rest[prod(shape) :]
    return parts


def _model(rows: np.ndarray) -> Model:
    """A model whose parts are views of its rows."""
    *filters, weights, bias = _shared(rows[BUCKETS + 1 :])
    return Model(rows[: BUCKETS + 1], filters, weights, bias, {})


def _initial(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Rows of a model whose embeddings begin with how much likelier each bucket is in toxic texts.

    seen: for each bucket, how many clean and toxic texts have it. texts: how many there are of both.
    """
    rng = np.random.default_rng(0)
    rows = np.zeros((BUCKETS + 1 + SHARED_ROWS, DEPTH), np.float32)
    model = _model(rows)
    model.embeddings[:-1] = rng.normal(0, 0.05, (BUCKETS, DEPTH))
    odds = np.log((seen + 1) / (texts + 2))
    model.embeddings[:-1, 0] = (odds[:, 1] - odds[:, 0]) / 4
    for kernel in model.filters:
        kernel[:] = rng.normal(0, 0.3, kernel.shape)
        kernel[0, 0, : FILTERS // 2] = np.abs(kernel[0, 0, : FILTERS // 2]) + 0.5
    model.weights[:] = 0.1
    model.bias[:] = -1
    return rows


def _descend(rows: np.ndarray, squares: np.ndarray, inputs: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """A step of gradient descent on texts that have words, with step sizes by parameter. Returns the changed rows.

    Only the words that won a pool get a gradient.
    """
    model = _model(rows)
    spaced, starts = _spaced(inputs, bounds)
    ends = starts + np.diff(bounds)
    found = model.responses(spaced)
    winners = [np.stack([a + x[a:b].argmax(axis=0) for a, b in zip(starts, ends, strict=True)]) for x in found]
    pooled = np.maximum(np.hstack([np.take_along_axis(x, at, axis=0) for x, at in zip(found, winners, strict=True)]), 0)
    error = 1 / (1 + np.exp(-(pooled @ model.weights + model.bias[0]))) - toxic
    back = error[:, None] * model.weights * (pooled > 0)
    shared = np.zeros((SHARED_ROWS, DEPTH), np.float32)
    *kernels, weights, bias = _shared(shared)
    weights[:] = error @ pooled
    bias[:] = error.sum()
    touched, pulls = [], []
    for k, (kernel, at) in enumerate(zip(model.filters, winners, strict=True)):
        pull = back[:, k * FILTERS : (k + 1) * FILTERS]
        for j in range(len(kernel)):
            buckets = spaced[at + j]
            kernels[k][j] = np.einsum("tfd,tf->df", model.embeddings[buckets].sum(axis=2), pull)
            own = (pull != 0) & (buckets[:, :, 0] < BUCKETS)
            touched.append(buckets[own])
            pulls.append(np.repeat((pull[:, :, None] * kernel[j].T)[own][:, None], 2, axis=1))
    changed, where = np.unique(np.concatenate(touched).ravel(), return_inverse=True)
    gradient = np.zeros((len(changed), DEPTH), np.float32)
    np.add.at(gradient, where, np.concatenate(pulls).reshape(-1, DEPTH))
    changed = np.concatenate([changed, np.arange(BUCKETS + 1, len(rows))])
    gradient = np.concatenate([gradient, shared])
    squares[changed] += gradient**2
    rows[changed] -= RATE * gradient / np.sqrt(squares[changed])
    return changed


def _labelled_inputs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word inputs, bounds and labels of the texts that have words."""
    for batch in slices(batches):
        inputs, bounds = word_inputs(batch["text"])
        some = np.diff(bounds) > 0
        if some.any():
            yield inputs, np.append(bounds[:-1][some], bounds[-1]), batch["toxic"].to_numpy()[some]


def _count(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each bucket how many clean and toxic texts have it, and how many texts there are of both."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((BUCKETS + 1, 2), np.int64)
        for inputs, bounds, toxic in _labelled_inputs(batches):
            text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
            once = np.unique(text[:, None] * BUCKETS + inputs)
            np.add.at(seen, (once % BUCKETS, toxic[once // BUCKETS]), 1)
            seen[BUCKETS] += np.bincount(toxic, minlength=2)
        some = np.flatnonzero(seen.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, *seen[some].T)], ["bucket", "clean", "toxic"])

    found = texts.mapInArrow(counted, "bucket long, clean long, toxic long").groupBy("bucket")
    found = found.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((BUCKETS + 1, 2))
    seen[found["bucket"].to_numpy()] = np.stack([found["clean"], found["toxic"]], axis=1)
    return seen[:-1], seen[-1]


def _pass(texts: DataFrame, rows: np.ndarray, squares: np.ndarray, epoch: int) -> None:
    """Let each task descend through its texts, and average what they changed, by how often they changed it."""
    shared = texts.sparkSession.sparkContext.broadcast((rows, squares))
    names = [f"{x}{i}" for x in ("value", "square") for i in range(DEPTH)]

    def descended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_squares = (x.copy() for x in shared.value)
        times = np.zeros(len(own), np.int64)
        rng = np.random.default_rng(epoch)
        for inputs, bounds, toxic in _labelled_inputs(batches):
            for some in np.array_split(rng.permutation(len(toxic)), -(-len(toxic) // BATCH)):
                words = np.concatenate([inputs[bounds[i] : bounds[i + 1]] for i in some])
                ends = np.cumsum(bounds[some + 1] - bounds[some])
                times[_descend(own, own_squares, words, np.append(0, ends), toxic[some])] += 1
        changed = np.flatnonzero(times)
        columns = [changed, times[changed], *own[changed].T, *own_squares[changed].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], ["row", "times", *names])

    found = texts.mapInArrow(descended, "row long, times long, " + ", ".join(f"{x} float" for x in names))
    means = [(F.sum(F.col(x) * F.col("times")) / F.sum("times")).cast("float").alias(x) for x in names]
    found = found.groupBy("row").agg(*means).toArrow()
    changed = found["row"].to_numpy()
    for i in range(DEPTH):
        rows[changed, i] = found[f"value{i}"].to_numpy()
        squares[changed, i] = found[f"square{i}"].to_numpy()
    shared.destroy()


def _best_threshold(steps: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that errs least, midway between its neighbours, from counts of texts by ascending steps."""
    wrong = np.append(0, np.cumsum(toxic)) + clean.sum() - np.append(0, np.cumsum(clean))
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[steps[0] - 1 / STEP], steps, [steps[-1] + 1 / STEP]])
    return float(edges[best[0]] + edges[best[-1] + 1]) / 2 * STEP


def _set_thresholds(model: Model, texts: DataFrame) -> Model:
    """Shift the bias so that THRESHOLD errs least on these texts, and set thresholds of languages with enough of both classes."""
    p = F.greatest(F.lit(1e-7), F.least(F.lit(1 - 1e-7), "toxicity"))
    step = F.round(F.log(p / (1 - p)) / STEP).cast("long").alias("step")
    counts = score(texts.where(F.col("text").rlike(r"\S")), model).groupBy(F.coalesce("lang", F.lit("")).alias("lang"), step)
    counts = counts.agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    every = counts.groupby("step")[["clean", "toxic"]].sum()
    if not every.clean.sum() or not every.toxic.sum():
        return model
    shift = np.log(THRESHOLD / (1 - THRESHOLD)) - _best_threshold(every.index.to_numpy(), every.clean.to_numpy(), every.toxic.to_numpy())
    thresholds = {}
    for lang, own in counts.sort_values("step").groupby("lang"):
        if min(own.clean.sum(), own.toxic.sum()) >= 20:
            best = shift + _best_threshold(own.step.to_numpy(), own.clean.to_numpy(), own.toxic.to_numpy())
            thresholds[lang] = float(1 / (1 + np.exp(-best)))
    return model._replace(bias=model.bias + np.float32(shift), thresholds=thresholds)


def train(labelled: DataFrame) -> Model:
    """Fit a model to texts with labels.

    labelled: doc_id, text, toxic and lang. Every row with an id and a label is used. The rows are
    stored once, in an order by hashes, so that classes and languages mix. With a class missing, the
    model scores all texts by the other.
    """
    known = labelled.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    order = F.xxhash64("doc_id", "text", "toxic")
    known = known.select("doc_id", "text", F.col("toxic").cast("long").alias("toxic"), "lang", order.alias("order"))
    known = stored(known.repartition("doc_id").sortWithinPartitions("order"), "labelled")
    back = F.pmod("order", F.lit(HELD_BACK)) == 0
    fitted = known.where(~back).select("text", "toxic")
    seen, texts = _count(fitted)
    rows = _initial(seen, texts)
    if not texts.all():
        model = _model(rows)
        model.weights[:] = 0
        model.bias[:] = 3.0 if texts[1] else -3.0
        return model
    squares = np.full(rows.shape, 1e-4, np.float32)
    for epoch in range(EPOCHS):
        _pass(fitted, rows, squares, epoch)
    return _set_thresholds(_model(rows), known.where(back).select("text", "toxic", "lang"))


def score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """Add a column with a score from 0 to 1 to every row of docs, which has a text and any other columns.

    A null or blank text gets the score of no words at all. A column of this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = shared.value.scores(*word_inputs(batch["text"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values.astype(np.float64))], [*batch.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields]).add(column, "double"))


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned, a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _possibly_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of docs whose doc_id is in ids, and few others. Rows of docs stay where they are."""
    mark = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(MARKS))
    part, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = ids.select(part.alias("part"), bit.alias("bit")).repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), (part == F.col("part")) & (F.getbit(byte, bit % 8) == 1), "left_semi")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts whose labels may be learned. A document with labels that disagree has a row for each.

    Most texts without such a label are left out before the join, which may have to move all that it gets.
    """
    labels = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    docs = _possibly_among(docs.select("doc_id", "text", "lang"), labels)
    return docs.join(labels.distinct(), "doc_id")


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a third of the labels."""
    docs = documents(spark, source_dir)
    model = train(labelled_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
    scored = score(docs.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), predicted)

"""A byte-level convolutional network that scores text quality.

A document's UTF-8 bytes are cut into overlapping chunks that cover all of
it.  Learned filters slide over each chunk and their largest response in the
chunk is kept.  A document's mean and largest responses over its chunks are
combined into one probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.session import bound_python_batches

# A chunk starts every STEP bytes and reaches REACH bytes into the next one.
STEP, REACH = 256, 8
# Filters span three blocks of four bytes and move one block at a time.
BLOCK, SPAN = 4, 3
EMBEDDED, FILTERS = 6, 24
# Chunks whose responses are in memory together.
CHUNK_BATCH = 256
# The network is fitted on at most this many labelled documents of each label.
FIT_ROWS = 3000


def to_chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of the texts (bytes, zero-padded), and the first chunk of each text."""
    raw = [(text or "").encode("utf-8", "replace") for text in texts]
    counts = np.array([max(1, -(-len(r) // STEP)) for r in raw])
    body = np.frombuffer(b"".join(r.ljust(n * STEP, b"\0") for r, n in zip(raw, counts, strict=True)), np.uint8)
    body = body.reshape(-1, STEP)
    starts = np.cumsum(counts) - counts
    reach = np.zeros((len(body), REACH), np.uint8)
    reach[:-1] = body[1:, :REACH]
    reach[starts + counts - 1] = 0
    return np.hstack([body, reach]), starts


class ByteNetwork:
    """The network's weights, its forward pass and its training."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = {
            "bytes": random.normal(0, 0.5, (256, EMBEDDED)),
            "filters": random.normal(0, 0.2, (SPAN, BLOCK * EMBEDDED, FILTERS)),
            "filter_bias": np.zeros(FILTERS),
            "output": random.normal(0, 0.1, 2 * FILTERS),
            "bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        blocks = w["bytes"][chunks].reshape(len(chunks), -1, BLOCK * EMBEDDED)
        places = STEP // BLOCK
        response = sum(blocks[:, i:i + places] @ w["filters"][i] for i in range(SPAN))
        best = response.argmax(axis=1)
        largest = np.take_along_axis(response, best[:, None], axis=1)[:, 0] + w["filter_bias"]
        return np.maximum(largest, 0), best, blocks

    def _combined(self, pooled: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.append(starts, len(pooled)))[:, None]
        return np.hstack([np.add.reduceat(pooled, starts) / counts, np.maximum.reduceat(pooled, starts)])

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for each text; a null text counts as empty."""
        chunks, starts = to_chunks(texts)
        pooled = np.vstack([self._pooled(chunks[i:i + CHUNK_BATCH])[0] for i in range(0, len(chunks), CHUNK_BATCH)])
        logit = self._combined(pooled, starts) @ self.weights["output"] + self.weights["bias"]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))

    def _gradients(self, texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        chunks, starts = to_chunks(texts)
        pooled, best, blocks = self._pooled(chunks)
        features = self._combined(pooled, starts)
        error = (1 / (1 + np.exp(-np.clip(features @ w["output"] + w["bias"], -30, 30))) - labels) / len(labels)
        back = error[:, None] * w["output"][None, :]
        counts = np.diff(np.append(starts, len(pooled)))
        text_of = np.repeat(np.arange(len(starts)), counts)
        largest = pooled == features[text_of, FILTERS:]
        down = (back[:, :FILTERS] / counts[:, None])[text_of] + back[text_of, FILTERS:] * largest
        down = down * (pooled > 0)
        grads = {"output": features.T @ error, "bias": error.sum(keepdims=True), "filter_bias": down.sum(axis=0),
                 "filters": np.zeros_like(w["filters"]), "bytes": np.zeros_like(w["bytes"])}
        rows = np.arange(len(chunks))[:, None]
        for i in range(SPAN):
            seen = blocks[rows, best + i]
            grads["filters"][i] = np.einsum("cfe,cf->ef", seen, down)
            onto = (down[:, :, None] * w["filters"][i].T[None]).reshape(-1, EMBEDDED)
            where = chunks[rows[:, :, None], (best + i)[:, :, None] * BLOCK + np.arange(BLOCK)].ravel()
            for e in range(EMBEDDED):
                grads["bytes"][:, e] += np.bincount(where, onto[:, e], minlength=256)
        return grads

    def fit(self, texts: list[str], labels: np.ndarray, rounds: int = 10, batch: int = 64,
            rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Train with Adam on whole texts; the same rows and seed give the same network."""
        random = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                step += 1
                for k, g in self._gradients([texts[i] for i in chosen], labels[chosen]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * move).astype(np.float32)
        return self


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> ByteNetwork:
    """Fit the network on up to ``most`` documents of each label.

    ``labels`` has ``(doc_id, quality)``; rows with a null are left out.  The
    sample takes the smallest hashes of the ids, so reruns agree.  Only its
    ids, a bounded number, are broadcast, and only its texts reach the
    driver.  The bias is then set back to the labels' true shares.  Where no
    document has label 0, or none has label 1, there is nothing to tell apart
    and every text scores 0.5.
    """
    usable = labels.select("doc_id", "quality").dropna().filter("quality IN (0, 1)")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [usable.filter(F.col("quality") == q).orderBy(*order).limit(most) for q in (0, 1)]
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .toPandas().sort_values("doc_id", kind="stable")
    )
    network = ByteNetwork()
    if sample["quality"].nunique() < 2:
        network.weights["output"][:] = 0
    else:
        target = sample["quality"].to_numpy(np.float32)
        network.fit(sample["text"].tolist(), target)
        shares = usable.groupBy("quality").count().toPandas().set_index("quality")["count"]
        taken = sample["quality"].value_counts()
        network.weights["bias"] += np.float32(np.log(shares[1] / shares[0]) - np.log(taken[1] / taken[0]))
    return network


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """The network's probability that the whole ``text`` has label 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [network.score(texts.iloc[at:at + 256].tolist()) for at in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(parts) if parts else [], index=texts.index, dtype="float64")

    return score(text)


def keep_quality(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns; all of them without labels."""
    bound_python_batches(documents.sparkSession)
    network = fit_quality(documents, labels)
    return documents.filter(quality_score(F.col("text"), network) >= least)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_query(spark: SparkSession, location: str) -> DataFrame:
    """The quality score of every document, from labels of the documents not held out."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    network = fit_quality(documents, labels.filter(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", quality_score(F.col("text"), network).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Language-model scoring by masked pseudo-likelihood.

A small network sees the words on both sides of a position and predicts the
word there. The sum of the log-probabilities of all words of a document, each
given its neighbours, is the document's pseudo-likelihood. The vocabulary comes
from counts over the whole corpus. Rarer words share ids in the network; each has
its own part of the probability of its id, by the counts of all words, which stay
a table and are joined by shuffle. Every task trains a copy of the network on
its own documents; the copies are averaged, weighted by the words they saw, and
the average starts the next round. The network has a fixed size; it learns from
every word of the corpus once, spread over the rounds. Texts are split into
words and numbered once; training and scoring read only the numbers.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import stored, table

CLASSES = MEMBERS = 64
WORDS = CLASSES * MEMBERS
# Words outside the vocabulary share these last ids, by a checksum.
OTHER_WORDS = 256
# Words beyond the vocabulary whose counts every task holds; those of still rarer words are joined.
COUNTED_WORDS = 60_000
# Different words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 300_000
SIDE = 2
EMBEDDING, HIDDEN = 16, 32
ROUNDS = 2
LEARNING_RATE = 0.1
CHUNK = 4096
# Texts and words that a task works on at a time; a longer text is taken alone.
GROUP_TEXTS, GROUP_WORDS = 500, 1 << 20

Parameters = dict[str, np.ndarray]
SHAPES = {
    "embedding": (WORDS + 1, EMBEDDING),  # the last row stands for places outside the text
    "hidden": (2 * SIDE * EMBEDDING, HIDDEN),
    "classes": (HIDDEN + 1, CLASSES),
    "members": (CLASSES, HIDDEN + 1, MEMBERS),
}


class WordIds(dict):
    """Id of every word: its place in the vocabulary, or a shared id."""

    def __init__(self, vocabulary: list[str]):
        super().__init__((w, i) for i, w in enumerate(vocabulary))

    def __missing__(self, word: str) -> int:
        return WORDS - OTHER_WORDS + zlib.crc32(word.encode("utf-8", "replace")) % OTHER_WORDS

    def of(self, text: str | None) -> np.ndarray:
        get, missing, words = self.get, self.__missing__, split_words(text)
        return np.fromiter([missing(w) if (i := get(w)) is None else i for w in words], np.int32, len(words))


def split_words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def first_parameters() -> Parameters:
    rng = np.random.default_rng(11)
    return {k: (rng.standard_normal(s) * (0.1 if k in ("embedding", "hidden") else 0.01)).astype(np.float32) for k, s in SHAPES.items()}


def flat(parameters: Parameters) -> np.ndarray:
    return np.concatenate([parameters[k].ravel() for k in SHAPES])


def shaped(values: np.ndarray) -> Parameters:
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = values[at:at + size].reshape(shape).astype(np.float32)
        at += size
    return out


def exponentials(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponential of every output in place and the logarithms' shift of each row.

    Outputs are sums of ``weights`` times numbers between -1 and 1. Rows are
    shifted by their maximum only where such sums could overflow.
    """
    shift = np.zeros((len(x), 1), np.float32)
    if np.abs(weights).sum(-2).max() > 80:
        shift = x.max(1, keepdims=True)
        x -= shift
    return np.exp(x, out=x), shift[:, 0]


def softmax(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Softmax of every row of outputs made with ``weights``, in place."""
    x, _ = exponentials(x, weights)
    x /= (x @ np.ones(x.shape[1], np.float32))[:, None]
    return x


def log_softmax_at(x: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax of every row at one column; changes ``x``."""
    picked = x[np.arange(len(x)), columns]
    x, shift = exponentials(x, weights)
    return picked - shift - np.log(x @ np.ones(x.shape[1], np.float32))


@dataclass
class Network:
    """Window network with a two-level output: a class of words, then the word in it."""

    p: Parameters

    def seen(self, around: np.ndarray) -> np.ndarray:
        return self.p["embedding"][around].reshape(len(around), -1)

    def forward(self, seen: np.ndarray) -> np.ndarray:
        hidden = np.ones((len(seen), HIDDEN + 1), np.float32)
        np.tanh(seen @ self.p["hidden"], out=hidden[:, :HIDDEN])
        return hidden

    @staticmethod
    def by_class(target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order of the targets by class, and the slice of every class in it."""
        kinds = (target // MEMBERS).astype(np.uint8)
        ends = np.concatenate([[0], np.bincount(kinds, minlength=CLASSES).cumsum()]).tolist()
        return np.argsort(kinds, kind="stable"), [(k, slice(ends[k], ends[k + 1])) for k in range(CLASSES) if ends[k] < ends[k + 1]]

    def inside(self, hidden: np.ndarray, slices: list[tuple[int, slice]]) -> np.ndarray:
        """Output for the words of each row's class; rows are ordered by class."""
        out = np.empty((len(hidden), MEMBERS), np.float32)
        for kind, rows in slices:
            np.matmul(hidden[rows], self.p["members"][kind], out=out[rows])
        return out

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target given the ids around it."""
        order, slices = self.by_class(target)
        hidden, kinds, members = self.forward(self.seen(around[order])), target[order] // MEMBERS, target[order] % MEMBERS
        logs = log_softmax_at(hidden @ self.p["classes"], kinds, self.p["classes"])
        logs += log_softmax_at(self.inside(hidden, slices), members, self.p["members"])
        out = np.empty_like(logs)
        out[order] = logs
        return out

    def gradients(self, around: np.ndarray, target: np.ndarray) -> Parameters:
        """Mean gradients of the negative log-probability."""
        order, slices = self.by_class(target)
        around, kinds, members = around[order], target[order] // MEMBERS, target[order] % MEMBERS
        n, seen, at = len(target), self.seen(around), np.arange(len(target))
        hidden = self.forward(seen)
        wrong = softmax(hidden @ self.p["classes"], self.p["classes"])
        wrong[at, kinds] -= 1
        g = {"classes": hidden.T @ wrong / n, "members": np.zeros_like(self.p["members"])}
        back = wrong @ self.p["classes"][:HIDDEN].T
        own = softmax(self.inside(hidden, slices), self.p["members"])
        own[at, members] -= 1
        for kind, rows in slices:
            np.matmul(hidden[rows].T, own[rows], out=g["members"][kind])
            back[rows] += own[rows] @ self.p["members"][kind, :HIDDEN].T
        g["members"] /= n
        back *= 1 - hidden[:, :HIDDEN] ** 2
        g["hidden"] = seen.T @ back / n
        columns = (self.p["hidden"] / n @ back.T).reshape(2 * SIDE, EMBEDDING, n).swapaxes(0, 1)
        places = around.T.ravel().astype(np.int64)
        g["embedding"] = np.stack([np.bincount(places, c.ravel(), WORDS + 1) for c in columns], 1).astype(np.float32)
        return g


def in_line(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several texts in one array with gaps between the texts, and where the words stand in it."""
    gap = np.full(SIDE, WORDS, np.int32)
    line = np.concatenate([x for own in ids for x in (gap, own)] + [gap])
    return line, np.flatnonzero(line < WORDS)


def around(line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Ids on both sides of places in a line."""
    return line[at[:, None] + np.array([k for k in range(-SIDE, SIDE + 1) if k])]


def windows(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids around every word of several texts, and the words themselves."""
    line, at = in_line(ids)
    return around(line, at), line[at]


def groups(texts: pd.Series) -> Iterator[list[np.ndarray]]:
    """Word ids of texts from their stored form, a bounded number of texts and words at a time."""
    own, words = [], 0
    for data in texts:
        own.append(np.frombuffer(data, "<u2").astype(np.int32))
        words += len(own[-1])
        if len(own) == GROUP_TEXTS or words >= GROUP_WORDS:
            yield own
            own, words = [], 0
    if own:
        yield own


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often every word stands in all texts: (word, n)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def found() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": np.fromiter(counts.values(), np.int64)})

        for part in batches:
            for text in part["text"]:
                counts.update(split_words(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield found()
                    counts.clear()
        yield found()

    words = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, words: int | None = None) -> dict[str, int]:
    """The commonest words with their counts, most frequent first; by default those that get an id of their own."""
    words = WORDS - OTHER_WORDS if words is None else words
    # Tasks send their own commonest words, so the clearly rarer ones are left out first, by powers of two.
    level, found = F.floor(F.log2("n")), 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        least, found = row["level"], found + row["words"]
        if found >= words:
            counts = counts.where(level >= least)
            break
    rows = counts.orderBy(F.desc("n"), "word").limit(words).collect()
    return {row["word"]: row["n"] for row in rows}


def corpus_vocabulary(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words of all texts, most frequent first."""
    return list(most_frequent(word_counts(docs, text_col)))


def shared_id_counts(counts: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """How often the words of every shared id occur together."""
    own = counts.sparkSession.createDataFrame([(w,) for w in vocabulary], "word string")
    rare = counts.join(F.broadcast(own), "word", "left_anti")
    sums = rare.groupBy((F.crc32(F.col("word").cast("binary")) % OTHER_WORDS).alias("id")).agg(F.sum("n").alias("n"))
    out = np.zeros(OTHER_WORDS)
    for row in sums.collect():
        out[row["id"]] = row["n"]
    return out


def word_ids(docs: DataFrame, vocabulary: list[str], text: Column, counts: dict[str, int] | None = None) -> Column:
    """Struct of the words of a text as ids (16 bits each), and what tells its rare words apart.

    ``log_counts`` adds up the logarithms of the counts of rare words that are
    in ``counts``; ``rare`` holds the others, joined by spaces.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, counts or {}))

    @F.pandas_udf("ids binary, log_counts double, rare string")
    def number(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = WordIds(shared.value[0])
        known = {w: i for i, w in enumerate([*own, *(w for w in shared.value[1] if w not in own)])}
        get = known.get
        ids = np.fromiter((own[w] for w in known), "<u2", len(known))
        logs = np.array([0.0 if w in own else math.log(shared.value[1][w]) for w in known])
        for batch in texts:
            rows = []
            for text in batch:
                words = split_words(text)
                at = np.fromiter([get(w, -1) for w in words], np.int32, len(words))
                new = np.flatnonzero(at < 0).tolist()
                if new:
                    found, rare = ids[at] if len(ids) else np.zeros(len(at), "<u2"), [words[i] for i in new]
                    found[new] = [own[w] for w in rare]
                    rows.append((found.tobytes(), float(logs[at[at >= 0]].sum()), " ".join(rare)))
                else:
                    rows.append((ids[at].tobytes(), float(logs[at].sum()), None))
            yield pd.DataFrame(rows, columns=["ids", "log_counts", "rare"])

    return number(text)


def averaged(copies: DataFrame, tasks: int) -> np.ndarray:
    """Weighted mean of the parameter copies (task, part, weight, values) of so many tasks.

    Copies are added up in groups of at most 64, in as many levels as that takes.
    """
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.stack([np.frombuffer(v, np.float64) for v in rows["values"]]).sum(0)
        return pd.DataFrame({"task": [int(rows["task"].iloc[0]) // 64], "part": [int(rows["part"].iloc[0])],
                             "weight": [float(rows["weight"].sum())], "values": [values.tobytes()]})

    while True:
        copies = copies.groupBy((F.col("task") / 64).cast("int"), "part").applyInPandas(add, copies.schema)
        tasks = -(-tasks // 64)
        if tasks <= 1:
            break
    rows = copies.toPandas().sort_values("part")
    return np.concatenate([np.frombuffer(v, np.float64) / w for v, w in zip(rows["values"], rows["weight"])]) if len(rows) else np.empty(0)


def train_masked_model(docs: DataFrame, vocabulary: list[str], rounds: int = ROUNDS, text_col: str = "text") -> Parameters:
    """Train on every word of all documents by averaging the networks of all tasks after every round."""
    return train_on_ids(stored(docs.select(word_ids(docs, vocabulary, F.col(text_col)).alias("words")), "word-ids"), rounds)


def train_on_ids(numbered: DataFrame, rounds: int = ROUNDS) -> Parameters:
    """The same for texts whose words are numbered, in a struct ``words`` as :func:`word_ids` gives it."""
    context = numbered.sparkSession.sparkContext
    texts = numbered.select("words.ids")
    tasks = texts.rdd.getNumPartitions()
    parameters = first_parameters()
    for number in range(rounds):
        start = context.broadcast(flat(parameters))

        def train(batches: Iterator[pd.DataFrame], start=start, number=number) -> Iterator[pd.DataFrame]:
            net, seen = Network(shaped(start.value.copy())), 0
            squares = {k: np.full(s, 1e-6, np.float32) for k, s in SHAPES.items()}
            for part in batches:
                for own in groups(part["ids"]):
                    line, at = in_line(own)
                    # every word is a target in one round; which places of a text come first depends on its words
                    at = at[np.concatenate([np.arange(len(x)) + x.sum() for x in own]) % rounds == number]
                    steps = -(-len(at) // CHUNK)
                    for j in range(steps):
                        rows = at[j::steps]
                        for name, g in net.gradients(around(line, rows), line[rows]).items():
                            squares[name] += g * g
                            net.p[name] -= LEARNING_RATE * g / np.sqrt(squares[name])
                        seen += len(rows)
            if seen:
                parts = np.array_split(flat(net.p).astype(np.float64) * seen, 32)
                yield pd.DataFrame({"task": TaskContext.get().partitionId(), "part": range(32), "weight": float(seen),
                                    "values": [x.tobytes() for x in parts]})

        mean = averaged(texts.mapInPandas(train, "task int, part int, weight double, values binary"), tasks)
        if len(mean):
            parameters = shaped(mean)
    return parameters


def score_documents(docs: DataFrame, vocabulary: list[str], parameters: Parameters, text_col: str = "text",
                    counts: DataFrame | None = None) -> DataFrame:
    """``docs`` with a struct ``masked_lm``: n_words, and log_probability summed over them.

    A null or empty text has no words and the sum 0. A column of that name is replaced.
    A rare word has the probability of its shared id times its part of the id's
    occurrences in ``counts``, by default those of ``docs``; a word that is not in
    there counts as seen once.
    """
    if counts is None:
        counts = stored(word_counts(docs, text_col), "word-counts")
    common = most_frequent(counts, WORDS + COUNTED_WORDS)
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "masked_lm"]).alias("row")
    numbered = stored(docs.select(columns, word_ids(docs, vocabulary, F.col(text_col), common).alias("words")), "word-ids")
    return score_ids(numbered, vocabulary, parameters, counts, common).select("row.*", "masked_lm")


def score_ids(numbered: DataFrame, vocabulary: list[str], parameters: Parameters, counts: DataFrame,
              common: dict[str, int]) -> DataFrame:
    """Rows (row, words) with ``masked_lm`` in place of the numbered words; ``common`` are the counts used for numbering."""
    part_of_id = np.zeros(WORDS)
    part_of_id[-OTHER_WORDS:] = -np.log(np.maximum(shared_id_counts(counts, vocabulary), 1))
    model = numbered.sparkSession.sparkContext.broadcast((parameters, part_of_id))

    @F.pandas_udf("n_words long, log_probability double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net, once = Network(model.value[0]), model.value[1]
        for batch in texts:
            sizes, sums = [], []
            for own in groups(batch):
                line, at = in_line(own)
                logs = [net.log_probability(around(line, at[j:j + 2 * CHUNK]), line[at[j:j + 2 * CHUNK]]) for j in range(0, len(at), 2 * CHUNK)]
                total = np.concatenate([[0.0], np.concatenate([[], *logs]) + once[line[at]]]).cumsum(dtype=np.float64)
                length = np.array([len(x) for x in own])
                ends = length.cumsum()
                sizes.append(length)
                sums.append(total[ends] - total[ends - length])
            yield pd.DataFrame({"n_words": np.concatenate([np.zeros(0, np.int64), *sizes]), "log_probability": np.concatenate([np.zeros(0), *sums])})

    scored = stored(numbered.select("row", "words.log_counts", "words.rare", score("words.ids").alias("found"),
                                    F.monotonically_increasing_id().alias("id")), "scored-documents")
    # The log of a word seen once is 0, so only repeated words add to the sum. Those that every task knows are in log_counts.
    least = min(common.values()) if len(common) == WORDS + COUNTED_WORDS else 0
    rare = scored.select("id", F.explode(F.split("rare", " ")).alias("word"))
    others = counts.where((F.col("n") > 1) & (F.col("n") <= least)).hint("shuffle_hash")
    more = rare.join(others, "word").groupBy("id").agg(F.sum(F.log("n")).alias("more"))
    total = F.col("found.log_probability") + F.col("log_counts") + F.coalesce("more", F.lit(0.0))
    return scored.join(more.hint("merge"), "id", "left").select(
        "row", F.struct(F.col("found.n_words").alias("n_words"), total.alias("log_probability")).alias("masked_lm"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = table(spark, sf_dir, "documents")
    counts = stored(word_counts(docs), "word-counts")
    common = most_frequent(counts, WORDS + COUNTED_WORDS)
    vocabulary = list(common)[:WORDS - OTHER_WORDS]
    numbered = stored(docs.select(F.struct("doc_id").alias("row"), word_ids(docs, vocabulary, F.col("text"), common).alias("words")), "word-ids")
    scored = score_ids(numbered, vocabulary, train_on_ids(numbered), counts, common)
    total, words = F.col("masked_lm.log_probability"), F.col("masked_lm.n_words")
    return scored.select("row.doc_id", words.alias("n_words"), total.alias("log_probability"),
                         (total / F.nullif(words, F.lit(0))).alias("mean_log_probability"))

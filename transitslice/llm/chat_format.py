"""Chat transcripts: who speaks in each line, and the turns in one canonical form.

A hidden Markov model has the speakers as states. A line shows a speaker marker
(a role column or a prefix like ``User:``; both may be missing or wrong) and
features of its text. What the features say about the speaker, and who follows
whom, is learned from the marked lines. The most likely sequence of speakers is found by the Viterbi
algorithm. Long transcripts are cut into runs of lines: the best score from any
speaker before a run to any at its end is a small matrix, these matrices settle
the speakers at the cuts, and then every run is decoded by itself.

The canonical form loses no text: :func:`parse_chat` gives the turns back.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import stored, table

ROLES = ["system", "user", "assistant"]
# Names that mark each role, in a role column or before a colon.
NAMES = {
    "system": ["system", "developer", "instruction"],
    "user": ["user", "human", "customer", "question", "q"],
    "assistant": ["assistant", "ai", "bot", "model", "gpt", "agent", "answer", "a"],
}
PREFIX = r"^\s*(?:#+\s*|\[|\*\*|<\|)?(?i:(" + "|".join(n for names in NAMES.values() for n in names) + r"))(?:\]|\*\*|\|>)?\s*:[ \t]?"
# A line of a text that reads like a turn's header; it gets a backslash in front, or one more.
HEADER = r"^(\\*<\|(?:" + "|".join(ROLES) + r")\|>)$"
START = len(ROLES)
# Chance of the next speaker after each one and, last, at the start of a transcript, before any is seen.
NEXT = np.array([[0.05, 0.90, 0.05], [0.01, 0.09, 0.90], [0.01, 0.90, 0.09], [0.20, 0.75, 0.05]])
# Weight of these chances, in numbers of seen lines.
PRIOR_LINES = 20
MARKER_TRUST = 0.98
LENGTHS = 16
# What a line may hold besides its length: a question, code or markup, a list, several lines.
SIGNS = [r"\?", r"```|[{}<>;]", r"(?m)^\s*(?:[-*•]|\d+[.)])\s", r"\n"]
FEATURES = LENGTHS << len(SIGNS)
RUN_BITS = 10  # a run has at most 2 ** 10 lines


def marked_role(name: Column) -> Column:
    """Number of the role that a name marks, null for other names."""
    name = F.lower(F.btrim(name))
    return F.coalesce(*[F.when(name.isin(NAMES[role]), F.lit(i)) for i, role in enumerate(ROLES)])


def text_feature(text: Column) -> Column:
    """Class of a line: magnitude of its length, and which of :data:`SIGNS` it holds."""
    magnitude = F.least(F.floor(F.log2(F.length(text) + F.lit(1))), F.lit(LENGTHS - 1))
    return sum((F.rlike(text, F.lit(sign)).cast("int") * (1 << i) for i, sign in enumerate(SIGNS)), magnitude * (1 << len(SIGNS))).cast("int")


def move_scores(runs: DataFrame) -> np.ndarray:
    """Log-chance of the next speaker after each one and, last, at the start of a transcript.

    Counted over neighbouring lines that are both marked; ``runs`` has ``chat``,
    ``run`` and ``seen``, the observations of up to 2 ** RUN_BITS lines.
    """
    marker = F.transform("seen", lambda x: F.floor(x / FEATURES).cast("int"))
    # a run begins after its predecessor's last line, which is left out; transcripts begin with their first run
    first = runs.groupBy("chat").agg(F.min(F.struct("run", F.get(marker, F.lit(0)).alias("role"))).alias("first")).select(
        F.lit(START).alias("before"), F.col("first.role").alias("role"))
    inner = runs.select(F.explode(F.arrays_zip(marker.alias("before"), F.slice(marker, 2, 1 << RUN_BITS).alias("role"))).alias("m")).select("m.before", "m.role")
    counts = PRIOR_LINES * NEXT
    for before, role, n in inner.where(f"before < {START}").union(first).where(f"role < {START}").groupBy("before", "role").count().collect():
        counts[before, role] += n
    return np.log(counts / counts.sum(1, keepdims=True))


def emission_table(lines: DataFrame) -> np.ndarray:
    """Log-likelihood of every observation (marker, feature) for each role.

    Observation ``marker * FEATURES + feature``; marker 3 stands for none.
    """
    counts = np.ones((len(ROLES), FEATURES))
    for role, feature, n in lines.where("marker is not null").groupBy("marker", "feature").count().collect():
        counts[role, feature] += n
    by_text = np.log(counts / counts.sum(1, keepdims=True))
    other = (1 - MARKER_TRUST) / (len(ROLES) - 1)
    by_marker = np.log(np.vstack([np.where(np.eye(len(ROLES)), MARKER_TRUST, other), np.ones(len(ROLES))]))
    return (by_marker[:, None, :] + by_text.T[None]).reshape(-1, len(ROLES))


def run_scores(seen: np.ndarray, emission: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best log-probability of a run from each speaker before it to each at its end."""
    best = moves + emission[seen[0]]
    for x in seen[1:]:
        best = (best[:, :, None] + moves[:START]).max(1) + emission[x]
    return best


def best_path(steps: list[np.ndarray], before: int, after: int | None) -> list[int]:
    """Viterbi path over steps, each a score from every speaker (and the start) to every next one."""
    score, back = steps[0][before], []
    for step in steps[1:]:
        through = score[:, None] + step[:START]
        back.append(through.argmax(0))
        score = through.max(0)
    path = [int(score.argmax()) if after is None else after]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def format_chat(lines: DataFrame, chat_col: str = "conv_id", order_col: str = "turn",
                name_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per line: chat, order, ``role``, ``starts_turn`` and ``rendered``.

    Lines are ordered by ``order_col``; ties and nulls by their text and name.
    ``rendered`` is the line after a header where the speaker changes, so that
    the rows of a chat joined in order give its canonical form. A prefix is left
    out where it was the marker of a line that got its role; elsewhere it stays.
    Lines that look like a header get a backslash in front. A null text is an
    empty line. Lines with a null chat form one chat.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    prefix = F.nullif(F.regexp_extract(text, PREFIX, 1), F.lit(""))
    by_name = marked_role(F.col(name_col))
    seen = lines.select(
        F.col(chat_col).alias("chat"), F.col(order_col).alias("place"), text.alias("text"),
        F.coalesce(by_name, marked_role(prefix)).alias("marker"), by_name.isNull().alias("by_prefix"), text_feature(text).alias("feature"))
    order = ["chat", "place", "text", "marker", "by_prefix"]
    # the sorted lines are numbered and stored; a number never changes afterwards
    seen = stored(seen.repartitionByRange(*order, F.rand(5)).sortWithinPartitions(*order)
                  .withColumn("line", F.monotonically_increasing_id()), "chat-lines")
    emission = emission_table(seen)
    observed = F.coalesce(F.col("marker"), F.lit(len(ROLES))) * FEATURES + F.col("feature")
    runs = seen.groupBy("chat", F.shiftright("line", RUN_BITS).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("line", observed.alias("seen")))).alias("lines"))
    runs = runs.select("chat", "run", "lines.line", "lines.seen")
    moves = move_scores(runs)

    @F.pandas_udf("array<double>")
    def scores(rows: pd.Series) -> pd.Series:
        return pd.Series([run_scores(x, emission, moves).ravel() for x in rows])

    @F.pandas_udf("array<int>")
    def speakers_at_cuts(chats: pd.Series) -> pd.Series:
        return pd.Series([best_path([np.array(list(m)).reshape(-1, START) for m in x], START, None) for x in chats])

    @F.pandas_udf("array<int>")
    def speakers(rows: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([
            [b, *best_path([moves + emission[x] for x in run], b, a)] for run, b, a in zip(rows, before, after)])

    # one small matrix for each run of up to a thousand lines is all that meets for a chat
    cuts = runs.select("chat", "run", scores("seen").alias("scores")).groupBy("chat").agg(
        F.sort_array(F.collect_list(F.struct("run", "scores"))).alias("runs"))
    cuts = cuts.select("chat", "runs.run", speakers_at_cuts("runs.scores").alias("after"))
    cuts = cuts.select(F.col("chat").alias("of"), F.explode(F.arrays_zip(
        "run", "after", F.concat(F.array(F.lit(START)), "after").alias("before"))).alias("cut")).where("cut.run is not null")
    paths = runs.join(cuts, F.col("chat").eqNullSafe(F.col("of")) & (F.col("run") == F.col("cut.run"))).select(
        "line", speakers("seen", "cut.before", "cut.after").alias("path"))
    spoken = paths.select(F.posexplode("line").alias("i", "line"), "path").select(
        "line", F.get("path", F.col("i") + 1).alias("speaker"), F.get("path", F.col("i")).alias("earlier"))
    role = F.get(F.array(*map(F.lit, ROLES)), F.col("speaker"))
    starts = F.col("speaker") != F.col("earlier")
    content = F.when(F.col("by_prefix") & (F.col("speaker") == F.col("marker")), F.regexp_replace("text", PREFIX, "")).otherwise(F.col("text"))
    content = F.regexp_replace(content, "(?md)" + HEADER, r"\\$1")
    return seen.join(spoken, "line").select(
        F.col("chat").alias(chat_col), F.col("place").alias(order_col), role.alias("role"), starts.alias("starts_turn"),
        F.concat(F.when(starts, F.concat(F.lit("<|"), role, F.lit("|>\n"))).otherwise(""), content, F.lit("\n")).alias("rendered"))


def parse_chat(rendered: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a transcript in canonical form; the lines of a turn are joined by line breaks."""
    turns: list[tuple[str, list[str]]] = []
    for line in rendered.split("\n")[:-1]:
        if re.match(HEADER, line) and not line.startswith("\\"):
            turns.append((line[2:-2], []))
        else:
            turns[-1][1].append(line[1:] if re.match(HEADER, line) else line)
    return [(role, "\n".join(lines)) for role, lines in turns]


def conversation_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Speaker and canonical form of every line of every conversation."""
    return format_chat(table(spark, sf_dir, "conversations"))

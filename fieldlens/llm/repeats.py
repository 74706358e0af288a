"""Removing long passages that occur more than once in a collection.

A passage of a given number of words is a window.  Each window has an anchor, the
run of a few words with the smallest hash in it, so equal windows have equal
anchors, and neighbouring windows mostly share one.  Documents meet on anchors
that occur more than once.  From there matches are extended both ways: first over
all words of the windows that share the anchor, and where these differ, window by
window.  Words in a window that occurs elsewhere are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.words import WHITE_SPACE, Words, byte_values, mix, run_hashes, slices, span_hashes
from fieldlens.session import materialize

WINDOW_WORDS = 50
ANCHOR_WORDS = 8

_VALUES = byte_values(WHITE_SPACE, fold_case=False)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over the ``width`` values from each place on; fewer at the end."""
    reach, step = values.copy(), 1
    while step < width:
        jump = min(step, width - step)
        reach[:-jump] = pick(reach[:-jump], reach[jump:])
        step += jump
    return reach


def anchors_of(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Places of all anchors, their hashes, and the first and last window that each serves."""
    width = window - ANCHOR_WORDS + 1
    runs, whole = run_hashes(words, ANCHOR_WORDS)
    n = len(runs)
    fits = np.arange(n) + window <= np.repeat(words.offsets[1:], np.diff(words.offsets))
    least = np.where(fits, _sliding(runs, width, np.minimum), np.uint64(0))
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least])
    at = np.flatnonzero(whole & (_sliding(padded, width, np.maximum)[:n] == runs) & (runs > 0))
    if not len(at):
        return at, runs[at], at, at
    serves = np.lib.stride_tricks.sliding_window_view(padded, width)[at] == runs[at, None]
    first = at - width + 1 + serves.argmax(axis=1)
    return at, runs[at], first, first + serves.sum(axis=1) - 1


ANCHORS = "array<struct<anchor: long, context: long, first: int, last: int>>"


def _anchors(window: int):
    def anchors(texts: pa.Array) -> pa.Array:
        found, counts = [[np.zeros(0, np.int64)] * 4], [np.zeros(1, np.int64)]
        for words in slices(texts, _VALUES):
            at, runs, first, last = anchors_of(words, window)
            context = mix(span_hashes(words, first=first, end=last + window) + (at - first).astype(np.uint64))
            text = np.searchsorted(words.offsets, at, "right") - 1
            begins = words.offsets[text]
            found.append([runs.view(np.int64), context.view(np.int64), first - begins, last - begins])
            counts.append(np.bincount(text, minlength=len(words)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        rows = pa.StructArray.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), *(pa.array(c.astype(np.int32)) for c in columns[2:])],
            names=["anchor", "context", "first", "last"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), rows)

    return F.arrow_udf(anchors, ANCHORS)


WINDOWS = "array<struct<anchor: long, hash: long, at: int, open: boolean>>"


def _windows(window: int):
    """The single windows that anchors serve, given ``(anchor, first, last, open)`` for each text."""
    def windows(texts: pa.Array, served: pa.Array) -> pa.Array:
        lists = []
        for words in slices(texts, _VALUES):
            hashes = span_hashes(words, window).view(np.int64)
            for i in range(len(words)):
                begin = int(words.offsets[i])
                lists.append([{"anchor": s["anchor"], "hash": h, "at": s["first"] + j, "open": s["open"]}
                              for s in served[words.first + i].as_py()
                              for j, h in enumerate(hashes[begin + s["first"]:begin + s["last"] + 1].tolist())])
        return pa.array(lists, pa.list_(pa.struct([("anchor", pa.int64()), ("hash", pa.int64()), ("at", pa.int32()),
                                                   ("open", pa.bool_())])))

    return F.arrow_udf(windows, WINDOWS)


def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    n_words, n_removed, kept = [], [], []
    for text, spans in zip(texts.to_pylist(), repeated.to_pylist(), strict=True):
        words = (text or "").encode().split()
        rest, done = [], 0
        for span in sorted(spans or (), key=lambda s: s["first"]):
            if span["first"] > done:
                rest += words[done:span["first"]]
            done = max(done, span["end"])
        rest += words[done:]
        n_words.append(len(words)), n_removed.append(len(words) - len(rest)), kept.append(b" ".join(rest).decode())
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                       pa.array(kept, pa.string())], names=["n_words", "n_removed", "kept"])


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(node, first, end)``: word ranges of ``docs (node, text)`` in which every window occurs more than once."""
    found = materialize(docs.select("node", F.explode(_anchors(window)("text")).alias("a")).select("node", "a.*"))
    # Tables of distinct keys are stored before a join: only then can Spark split the rows of a very common key.
    twice = materialize(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    shared = materialize(found.join(twice, "anchor"))

    contexts = materialize(shared.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("node", "first", "last")).alias("one")))
    whole = shared.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "node", "first", (F.col("last") + window).alias("end"))

    differing = materialize(contexts.groupBy("anchor").count().where("count > 1").select("anchor"))
    served = (contexts.join(differing, "anchor").select("one.*", "anchor", (F.col("n") == 1).alias("open"))
              .groupBy("node").agg(F.collect_list(F.struct("anchor", "first", "last", "open")).alias("served")))
    windows = materialize(served.join(docs, "node").select("node", F.explode(_windows(window)("text", "served")).alias("w"))
                          .select("node", "w.*"))
    again = materialize(windows.groupBy("anchor", "hash").agg(
        F.count_distinct("node", "at").alias("n")).where("n > 1").select("anchor", "hash"))
    single = windows.where("open").join(again, ["anchor", "hash"]).select(
        "node", F.col("at").alias("first"), (F.col("at") + window).alias("end"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                   name: str = "repeats") -> DataFrame:
    """Add the struct ``name`` to every document: ``n_words``, ``n_removed`` and ``kept``.

    ``kept`` has the document's words, joined by one space, without those in any run of
    ``window`` words that also starts elsewhere, in the same document or another.  Every
    copy is removed, judged on the texts as given.  Words are split at white space and
    compared unchanged.  A null or empty text has no words.  Keys tell documents apart.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window needs at least {ANCHOR_WORDS} words")
    spans = repeated_spans(docs.select(F.col(key).alias("node"), F.col(text).alias("text")), window)
    lists = spans.distinct().groupBy("node").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    joined = docs.join(lists, docs[key] == lists["node"], "left")
    done = F.arrow_udf(_without, "n_words long, n_removed long, kept string")(docs[text], lists["spans"])
    return joined.select(*(docs[c] for c in docs.columns), done.alias(name))

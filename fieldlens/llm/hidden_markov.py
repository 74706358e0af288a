"""Scoring texts with a hidden Markov language model trained on the collection itself.

Each token of a text is drawn by a latent state, which then passes to the next.  The
model is trained by Baum-Welch over every text.  Each word has a probability of its own
in each state, so these are a Spark table, whose rows hold all words of one range of
hashes.  Texts are stored in blocks with their distinct words.  A block sends the expected
counts of its words to the rows of their ranges, and gets their new values from there.
Each pass over the texts takes them in portions and updates the model after each, which
needs far fewer passes than one update a pass.  Only the start and the moves of states are
held by the driver.  A text's score is its exact probability, from the scaled forward
recursion over all its tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.words import WHITE_SPACE, byte_values, slices
from fieldlens.session import Successive, scratch_folder

STATES = 8
#: Texts are stored together until they have so many tokens.
BLOCK_TOKENS = 1_000_000
#: Longer texts are worked on in stretches of so many tokens side by side.
STRETCH = 512
#: Share of a word's count that every state gives it, whatever the state's own expected count.
COMMON_SHARE = 0.2
#: Training ends when a pass raises the mean log10 probability of a token by less than this.
LEAST_RISE = 0.001

_VALUES = byte_values(WHITE_SPACE, fold_case=True)
#: The token after the last word of every text.
END = np.uint64(0x2545F4914F6CDD1D)
#: Each pass takes the training texts in so many portions, dealt by a hash of the text.
PORTIONS = 4
#: How far an update goes beyond the new expected counts, in the logarithm of a word's share of each state.
#: Words that occur mostly in other portions move less, by their share of occurrences here times ``PORTION_WEIGHT``.
REACH, PORTION_WEIGHT = 2.0, 2.0
LEAST_SHARE = 1e-6
#: A range of word hashes has the words of about so many blocks.
BLOCKS_A_RANGE = 8

#: What ranges of words store: their words with counts and shares of states (``block`` is null), and the same for
#: the words of each block that asked.  ``sums`` are expected tokens of each state; in range -1, the counts for the driver.
STORED = "range int, block long, words binary, times binary, shares binary, sums array<double>"
#: What blocks send to a range: words, with expected counts or, where these are null, to ask for their values.
SENT = "home int, sender long, words binary, uses binary, sums array<double>"
_STATE_COLUMNS = [f"s{i}" for i in range(STATES)]


@dataclass
class Model:
    """Start and moves of the states, and what turns expected counts of words into probabilities."""

    first: np.ndarray
    moves: np.ndarray
    #: Expected tokens of each state, and the tokens and distinct words of all training texts.
    totals: np.ndarray
    tokens: int
    types: int

    @property
    def mass(self) -> float:
        """Sum of all smoothed counts: half a token more for each word, and for all unknown words together."""
        return self.tokens + 0.5 * (self.types + 1)

    def common(self, times: np.ndarray) -> np.ndarray:
        """The part of each word's probability that is the same in every state."""
        return (0.5 + COMMON_SHARE * times) / self.mass

    def words(self, times: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Probability of each word (rows) in each state; those of all words and one unknown word add up to 1."""
        own = (1 - COMMON_SHARE) * self.tokens / self.mass
        return own * expected / np.maximum(self.totals, 1e-300) + self.common(times)[:, None]


def _block(parts: list[tuple], nodes: pa.Array, training: bool, portion: int, number: int) -> pa.RecordBatch:
    hashes, lengths = (np.concatenate(column) for column in zip(*parts, strict=True))
    words, symbols, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    values = [number, training, portion, nodes, lengths, words.view(np.int64), uses, words.tobytes(),
              symbols.astype("<u4").tobytes()]
    kinds = [pa.int64(), pa.bool_(), pa.int32(), pa.list_(nodes.type), pa.list_(pa.int64()), pa.list_(pa.int64()),
             pa.list_(pa.int64()), pa.binary(), pa.binary()]
    columns = [pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], k) for v, k in zip(values, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(
        columns, names=["block", "training", "portion", "nodes", "lengths", "words", "uses", "hashes", "symbols"])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts that are either all for training, and of one portion, or all not."""
    number = TaskContext.get().partitionId() << 32
    held: dict[tuple[bool, int], tuple[list, list]] = {
        kind: ([], []) for kind in [(False, -1), *((True, i) for i in range(PORTIONS))]}
    for batch in batches:
        chosen = batch.column("training").fill_null(False).to_numpy(zero_copy_only=False)
        for words in slices(batch.column("text"), _VALUES):
            hashes, lengths = np.insert(words.hashes, words.offsets[1:], END), np.diff(words.offsets) + 1
            training, nodes = chosen[words.first:words.first + len(words)], batch.column("node").slice(words.first, len(words))
            portions = np.add.reduceat(hashes, np.cumsum(lengths) - lengths) % np.uint64(PORTIONS)
            for (learn, portion), (parts, keys) in held.items():
                own = training & (portions == portion) if learn else ~training
                if not own.any():
                    continue
                parts.append((hashes[np.repeat(own, lengths)], lengths[own]))
                keys.append(nodes.filter(pa.array(own)))
                if sum(len(h) for h, _ in parts) >= BLOCK_TOKENS:
                    yield _block(parts, pa.concat_arrays(keys), learn, portion, number)
                    number += 1
                    parts.clear(), keys.clear()
    for (learn, portion), (parts, keys) in held.items():
        if parts:
            yield _block(parts, pa.concat_arrays(keys), learn, portion, number)
            number += 1


def block_schema(node: str) -> str:
    """Columns of stored blocks whose texts have keys of type ``node``; ``hashes`` are ``words`` as one value, read faster."""
    return (f"block long, training boolean, portion int, nodes array<{node}>, lengths array<long>, words array<long>, "
            "uses array<long>, hashes binary, symbols binary")


def word_counts(blocks: DataFrame) -> DataFrame:
    """``(word, times)`` of every token of ``blocks``, by hash; the end of a text is one."""
    return (blocks.select(F.explode(F.arrays_zip("words", "uses")).alias("w"))
            .groupBy(F.col("w.words").alias("word")).agg(F.sum("w.uses").alias("times")))


class _Forward:
    """The scaled forward recursion over whole texts side by side, in stretches of ``STRETCH`` tokens.

    Tokens are held in order of their place in a stretch, so that those of one place lie together, and
    columns are tokens.  A text's later stretches begin in the exact state that the earlier ones lead to: the
    product of all moves and draws of each stretch is found first, for all stretches at once.
    """

    def __init__(self, model: Model, words: np.ndarray, symbols: np.ndarray, lengths: np.ndarray):
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sizes = np.minimum(lengths[text] - number * STRETCH, STRETCH)
        order = np.argsort(-sizes, kind="stable")
        starts = ((np.cumsum(lengths) - lengths)[text] + number * STRETCH)[order]
        #: How many stretches have a token at each place, and where the tokens of each place begin.
        going = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
        edges = np.cumsum(going) - going
        self.places = list(zip(going.tolist(), edges.tolist()))
        self.symbols = np.empty(len(symbols), np.int64)
        for t, (n, at) in enumerate(self.places):
            self.symbols[at:at + n] = symbols[starts[:n] + t]
        kind = words.dtype
        self.moves = model.moves.astype(kind)
        # the likeliest state of each word gets 1, so that products stay within range
        peaks = words.max(axis=1)
        self.drawn = np.take(np.ascontiguousarray((words / peaks[:, None]).T), self.symbols, axis=1)
        #: The state before each stretch, and the chances of what follows it.
        self.enter = np.repeat(model.first.astype(kind)[:, None], len(text), 1)
        self.after = np.ones_like(self.enter)
        self.later = number[order] > 0
        self.before = np.zeros_like(self.enter)
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        self._join_stretches(column, pieces, sizes[order])
        self.states, self.scales = np.empty_like(self.drawn), np.empty(len(symbols), kind)
        sums, state = np.zeros(len(text)), self.enter
        for n, at in self.places:
            here, scale = self.states[:, at:at + n], self.scales[at:at + n]
            np.multiply(state[:, :n], self.drawn[:, at:at + n], out=here)
            here.sum(axis=0, out=scale)
            here /= scale
            state = self.moves.T @ here
        logs = np.log10(self.scales, dtype=np.float64) + np.log10(peaks, dtype=np.float64)[self.symbols]
        for n, at in self.places:
            sums[:n] += logs[at:at + n]
        self.scores = np.bincount(text[order], sums, len(lengths))

    def _join_stretches(self, column: np.ndarray, pieces: np.ndarray, sizes: np.ndarray) -> None:
        """Set what comes before and after each stretch of the texts that have several."""
        long = np.flatnonzero(pieces > 1)
        if not len(long):
            return
        firsts = (np.cumsum(pieces) - pieces)[long]
        own = np.sort(column[np.concatenate([np.arange(f, f + p) for f, p in zip(firsts, pieces[long])])])
        states = len(self.moves)
        # [to, from, stretch]; a text's first token follows no move
        product = np.where(self.later[own], self.moves.T[:, :, None], np.eye(states, dtype=self.moves.dtype)[:, :, None])
        products = np.empty((states, states, len(own)), self.moves.dtype)
        going = np.searchsorted(-sizes[own], -np.arange(len(self.places) + 1), "left")
        for t, (_, at) in enumerate(self.places):
            n = going[t]
            if t:
                product = (self.moves.T @ product[:, :, :n].reshape(states, -1)).reshape(states, states, n)
            product *= np.take(self.drawn, at + own[:n], axis=1)[:, None]
            if t % 4 == 3:
                product /= product.max(axis=(0, 1))
            products[:, :, going[t + 1]:n] = product[:, :, going[t + 1]:]
        place = np.zeros(len(column), np.int64)
        place[own] = np.arange(len(own))
        most = int(pieces.max())
        for i in range(1, most):
            more = column[firsts[pieces[long] > i] + i]
            last = column[firsts[pieces[long] > i] + i - 1]
            start = self.enter[:, last] if i == 1 else self.before[:, last]
            ended = np.einsum("tfn,fn->tn", products[:, :, place[last]], start)
            self.before[:, more] = ended / ended.sum(axis=0)
        self.enter[:, self.later] = self.moves.T @ self.before[:, self.later]
        for i in range(most - 1, 0, -1):
            more = column[firsts[pieces[long] > i] + i]
            last = column[firsts[pieces[long] > i] + i - 1]
            chance = np.einsum("tfn,tn->fn", products[:, :, place[more]], self.after[:, more])
            self.after[:, last] = chance / (chance * self.before[:, more]).sum(axis=0)


def forward_scores(model: Model, words: np.ndarray, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exact log10 probability of each whole text; ``symbols`` are rows of ``words``, text after text."""
    return _Forward(model, words, symbols, lengths).scores


def expected_counts(model: Model, words: np.ndarray, symbols: np.ndarray,
                    lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected counts of first states, moves and words (rows) over whole texts, and the texts' log10 probability."""
    ahead = _Forward(model, words, symbols, lengths)
    states, moves, back = ahead.states, np.zeros_like(model.moves), ahead.after
    onward = ahead.drawn
    onward /= ahead.scales
    for t in range(len(ahead.places) - 1, -1, -1):
        n, at = ahead.places[t]
        here = onward[:, at:at + n]
        here *= back[:, :n]
        states[:, at:at + n] *= back[:, :n]
        if t:
            before = ahead.places[t - 1][1]
            moves += states[:, before:before + n] @ here.T
            # a state that can hardly have been reached may make what follows more likely than numbers can tell
            np.minimum(ahead.moves @ here, 1e15, out=back[:, :n])
        else:
            moves += ahead.before[:, :n] @ here.T
            first = states[:, :n][:, ~ahead.later[:n]].sum(axis=1)
    uses = np.stack([np.bincount(ahead.symbols, row, len(words)) for row in states], axis=1)
    return first, moves * model.moves, uses, float(ahead.scores.sum())


def _numbers(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
    return pa.table({name: pa.array([row[i] for row in rows], kinds[kind])
                     for i, (name, kind) in enumerate(c.split() for c in schema.split(", "))})


def _by_range(words: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """The ranges in which sorted word hashes lie, with the places of their words."""
    ranges = (words >> np.uint64(64 - bits)).astype(np.int64)
    edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(words)]
    return [(int(ranges[a]), slice(a, b)) for a, b in zip(edges, edges[1:])]


def _asked(blocks: DataFrame, bits: int) -> DataFrame:
    """What ``blocks`` send to get the values of their words."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column("block").to_pylist(), batch.column("hashes")):
                words = _numbers(words, "<u8")
                yield from _table([(home, block, words[at].tobytes(), None, None) for home, at in _by_range(words, bits)],
                                  SENT).to_batches()

    return blocks.select("block", "hashes").mapInArrow(ask, SENT)


def _updated(model: Model, times: np.ndarray, shares: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """New shares of states in the count of each word, from its expected ``uses`` in one portion."""
    seen = uses.sum(axis=1)
    met = np.flatnonzero(seen > 0)
    old, times, seen, uses = shares[met], times[met], seen[met].astype(np.float32), uses[met].astype(np.float32)
    drawn = model.words(times, times[:, None] * old)
    new = uses * np.maximum(0, 1 - model.common(times)[:, None] / drawn).astype(np.float32) / seen[:, None]
    weight = np.minimum(1, PORTION_WEIGHT * seen / times)[:, None].astype(np.float32)
    mass = old.sum(axis=1, keepdims=True) * (1 - weight) + new.sum(axis=1, keepdims=True) * weight
    start = np.maximum(old, LEAST_SHARE)
    moved = start * np.clip(np.maximum(new, LEAST_SHARE) / start, 0.01, 100) ** (REACH * weight)
    shares = shares.copy()
    shares[met] = moved * (mass / moved.sum(axis=1, keepdims=True))
    return shares


def _exchange(table: DataFrame, sent: DataFrame, model: Model | None = None) -> DataFrame:
    """The rows of ``table`` updated by the expected counts in ``sent``, and the values of the words asked for there."""

    def exchange(own: pa.Table, met: pa.Table) -> pa.Table:
        home = (own.column("range") if own.num_rows else met.column("home"))[0].as_py()
        if home < 0:
            return _table([(home, None, None, None, None, np.sum(met.column("sums").to_pylist(), axis=0))], STORED)
        words, times, shares = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros((1, STATES), np.float32)
        rows = []
        if own.num_rows:
            words, times = _numbers(own.column("words")[0], "<u8"), _numbers(own.column("times")[0], "<i8")
            shares = _numbers(own.column("shares")[0], "<f2").reshape(-1, STATES).astype(np.float32)
            uses = np.zeros(shares.shape)
            for of, use in zip(met.column("words"), met.column("uses")):
                if use.is_valid:
                    uses[np.searchsorted(words, _numbers(of, "<u8"))] += _numbers(use, "<f4").reshape(-1, STATES)
            if model:
                shares = _updated(model, times, shares, uses).astype("<f2")
            rows = [(home, None, words.tobytes(), times.tobytes(), shares.astype("<f2").tobytes(),
                     times @ shares.astype(np.float64))]
        for of, use, block in zip(met.column("words"), met.column("uses"), met.column("sender").to_pylist()):
            if not use.is_valid:
                of = _numbers(of, "<u8")
                at = np.minimum(np.searchsorted(words, of), len(words) - 1)
                known = words[at] == of
                rows.append((home, block, None, (times[at] * known).tobytes(),
                             (shares[at] * known[:, None]).astype("<f2").tobytes(), None))
        return _table(rows, STORED)

    return table.groupBy("range").cogroup(sent.groupBy("home")).applyInArrow(exchange, STORED)


def _read_block(block: pa.Table, met: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's symbols and text lengths, and the count and expected counts of each of its words."""
    met = met.sort_by("range")
    times = np.concatenate([_numbers(v, "<i8") for v in met.column("times")])
    shares = np.concatenate([_numbers(v, "<f2") for v in met.column("shares")]).reshape(-1, STATES)
    return (_numbers(block.column("symbols")[0], "<u4"), block.column("lengths")[0].values.to_numpy(), times,
            times[:, None] * shares.astype(np.float64))


def _expected(blocks: DataFrame, stored: DataFrame, model: Model, bits: int) -> DataFrame:
    """What ``blocks`` send after the forward and backward recursions over their texts."""

    def expect(block: pa.Table, met: pa.Table) -> pa.Table:
        symbols, lengths, times, expected = _read_block(block, met)
        first, moves, uses, score = expected_counts(model, model.words(times, expected).astype(np.float32), symbols, lengths)
        number, words = block.column("block")[0].as_py(), _numbers(block.column("hashes")[0], "<u8")
        uses = uses.astype("<f4")
        return _table([(-1, number, None, None, [*first, *moves.ravel(), score]),
                       *((home, number, words[at].tobytes(), uses[at].tobytes(), None) for home, at in _by_range(words, bits))], SENT)

    return (blocks.select("block", "lengths", "hashes", "symbols").groupBy("block")
            .cogroup(stored.where("block IS NOT NULL").select("range", "block", "times", "shares").groupBy("block"))
            .applyInArrow(expect, SENT))


def _starting_table(counted: DataFrame, bits: int) -> DataFrame:
    """All words by range; every word leans to one state, by its hash."""

    def start(words: pa.Table) -> pa.Table:
        hashes, times = words.column("word").to_numpy().view(np.uint64), words.column("times").to_numpy()
        order = np.argsort(hashes)
        hashes, times = hashes[order], times[order]
        shares = np.full((len(hashes), STATES), 0.5 / STATES)
        shares[np.arange(len(hashes)), (hashes % np.uint64(STATES)).astype(np.int64)] += 0.5
        return _table([(words.column("range")[0].as_py(), None, hashes.tobytes(), times.astype("<i8").tobytes(),
                        shares.astype("<f2").tobytes(), times @ shares)], STORED)

    return counted.withColumn("range", F.shiftrightunsigned("word", 64 - bits).cast("int")).groupBy("range").applyInArrow(start, STORED)


def _words_of(stored: DataFrame) -> DataFrame:
    return stored.where("block IS NULL AND range >= 0")


def _fit(blocks: DataFrame, counted: DataFrame, bits: int) -> tuple[Model, DataFrame]:
    """The trained model and its words by range."""
    steps = Successive(blocks.sparkSession)
    portions = [blocks.where(F.col("portion") == i) for i in range(PORTIONS)]
    stored = steps.store(_exchange(_starting_table(counted, bits), _asked(portions[0], bits)))
    tokens, types = counted.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()

    def sums() -> tuple[np.ndarray, np.ndarray | None]:
        rows = stored.where("sums IS NOT NULL").select("range", "sums").orderBy("range").collect()
        return (np.sum([r["sums"] for r in rows if r["range"] >= 0] or [[0.0] * STATES], axis=0),
                next((np.array(r["sums"]) for r in rows if r["range"] < 0), None))

    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.5 / STATES) + 0.5 * np.eye(STATES),
                  sums()[0], tokens, types)
    last = -np.inf
    while tokens:
        score = 0.0
        for i, portion in enumerate(portions):
            sent = _expected(portion, stored, model, bits).union(_asked(portions[(i + 1) % PORTIONS], bits))
            stored = steps.store(_exchange(_words_of(stored), sent, model))
            totals, cells = sums()
            if cells is None:  # no text in this portion
                continue
            first, moves = cells[:STATES] + 0.1, cells[STATES:-1].reshape(STATES, STATES) + 0.1
            score += cells[-1] / tokens
            model = Model(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), totals, tokens, types)
        if not score - last >= LEAST_RISE:  # also where the score is not a number
            break
        last = score
    return model, _words_of(stored)


def _range_bits(blocks: DataFrame) -> int:
    return max(3, (blocks.count() // BLOCKS_A_RANGE).bit_length())


def train(blocks: DataFrame, counted: DataFrame) -> tuple[Model, DataFrame]:
    """Baum-Welch over all of ``blocks`` until their probability stops rising, with the table of expected counts.

    ``counted (word, times)`` are the counts of all words of the blocks.  The table has one row a word, with the
    expected counts by state in ``s0`` and on.
    """
    model, table = _fit(blocks, counted, _range_bits(blocks))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, times, shares in zip(*(batch.column(c) for c in ("words", "times", "shares"))):
                times = _numbers(times, "<i8")
                expected = times[:, None] * _numbers(shares, "<f2").reshape(-1, STATES).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(_numbers(words, "<i8")), pa.array(times), *map(pa.array, expected.T)],
                                                 names=["word", "times", *_STATE_COLUMNS])

    return model, table.mapInArrow(rows, "word long, times long, " + ", ".join(f"{c} double" for c in _STATE_COLUMNS))


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the documents where the SQL condition ``training`` holds and
    scores all.  Tokens are the words between white space, A-Z in lower case, and one end
    of text; a null or empty text has the end only.  ``n_known`` counts tokens that occur
    in training.  ``base_score`` is the log10 probability by smoothed counts of single
    tokens, and ``score`` that by the hidden Markov model.  Keys tell documents apart.
    """
    docs = docs.select(F.col(key).alias("node"), F.col(text).alias("text"), F.expr(training).alias("training"))
    kind = docs.schema["node"].dataType.simpleString()
    # one folder for each portion, so that no step reads the others
    path = scratch_folder(docs.sparkSession, "blocks")
    docs.mapInArrow(_blocks, block_schema(kind)).write.partitionBy("portion").parquet(path)
    blocks = docs.sparkSession.read.schema(block_schema(kind)).parquet(path)
    learned, bits = blocks.where("training"), _range_bits(blocks)
    model, table = _fit(learned, word_counts(learned), bits)

    def score(block: pa.Table, met: pa.Table) -> pa.Table:
        symbols, lengths, times, expected = _read_block(block, met)
        starts = np.cumsum(lengths) - lengths
        base = np.add.reduceat(np.log10((times + 0.5) / model.mass)[symbols], starts)
        known = np.add.reduceat((times > 0)[symbols], starts, dtype=np.int64)
        scores = forward_scores(model, model.words(times, expected), symbols, lengths)
        return pa.table([block.column("nodes")[0].values, pa.array(lengths), pa.array(known),
                         pa.array(np.full(len(lengths), model.tokens)), pa.array(base), pa.array(scores)],
                        names=["node", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    values = _exchange(table, _asked(blocks, bits)).where("block IS NOT NULL")
    return blocks.select("block", "nodes", "lengths", "symbols").groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        score, f"node {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("node", key)

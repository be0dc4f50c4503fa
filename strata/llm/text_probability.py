"""Score texts by how probable a language model finds them, learned from the texts themselves.

The model reads a text word by word and predicts each word bit by bit. Frequent words have a
code of their own; the others follow an escape code and are spelled in bytes. For each bit, several
predictors look up how often the bit was 1 after the same context: anywhere, or after the
word before, and when spelling after the last one, two or three bytes. Their predictions are combined in
the logistic domain with weights that a gate selects by how well the context is known. Each task
learns the weights online, from one block of bits after the other, and Spark averages them. Then the model
stands still, so that a text has the same score wherever and whenever it is scored.

The counts of pairs of words grow with the texts and stay distributed: what a word costs after
another is computed once for each pair that occurs, however often, and joined to the texts. Every
task holds only the most frequent pairs and words, and the counts for spelling, whose size is fixed.

Texts are read as words: runs of characters other than ASCII white space, A to Z as a to z,
with one end after the last word. Beside the model's score stands that of a plain word-count
model with add-one smoothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches, pieces, text_bytes, texts_of
from strata.llm.count_tables import COUNTS_SCHEMA, counts_of_task, summed_counts
from strata.llm.languages import fold
from strata.llm.words import hashes_between, mixed, word_edges, word_hashes
from strata.session import fresh_folder, shuffles_freed

#: Words that get a code of their own, at most; the others are spelled.
CODED_WORDS = 1 << 18
#: Bits of the longest code, and bits that hold the number of a word.
CODE_BITS, ID_BITS = 22, 19
#: Words and pairs with the greatest counts that every task holds; the others are joined.
COMMON_WORDS, COMMON_PAIRS = 1 << 19, 1 << 19
#: Slots for the counts of each context used in spelling.
SPELLING_SLOTS = 1 << 18
#: Parts in which rare pairs are joined with their costs, one after the other: each needs disk for its shuffle.
_JOIN_PARTS = 4
#: The end of a text among the word hashes.
_END = 0
_PIECE_BYTES = 4 << 20


class Mixer:
    """Weights that combine the log-odds of several predictors, by gate.

    All log-odds are those of what the bit was, so that the probability given to it is the
    logistic function of their weighted sum."""

    def __init__(self, gates: int, predictors: int):
        self.weights = np.full((gates, predictors), 1.0 / predictors)
        self.precision = np.tile(np.eye(predictors) * 4, (gates, 1, 1))

    def odds(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return sum(self.weights[gate, i] * x for i, x in enumerate(inputs))

    def learn(self, inputs: list[np.ndarray], gate: np.ndarray, often: np.ndarray | float = 1.0) -> None:
        """Move the weights by one online Newton step towards what a block of bits was."""
        gates, n = self.weights.shape
        right = 1 / (1 + np.exp(-np.clip(self.odds(inputs, gate), -30, 30)))
        slope, bend = often * (1 - right), often * right * (1 - right)
        slopes = np.stack([np.bincount(gate, slope * x, gates) for x in inputs], axis=1)
        for i in range(n):
            for j in range(i + 1):
                total = np.bincount(gate, bend * inputs[i] * inputs[j], gates)
                self.precision[:, i, j] += total
                if i != j:
                    self.precision[:, j, i] += total
        self.weights = np.clip(self.weights + np.linalg.solve(self.precision, slopes[:, :, None])[:, :, 0], -1, 3)

    def packed(self) -> pa.RecordBatch:
        """What :func:`averaged` needs of one task."""
        sums = np.concatenate([self.precision.ravel(), np.einsum("gij,gj->gi", self.precision, self.weights).ravel()])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "value"])


def averaged(parts: DataFrame, gates: int, predictors: int) -> Mixer:
    """The mean of the weights of all tasks, each weighted by how much the task knows about it."""
    total = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    mixer = Mixer(gates, predictors)
    if total.num_rows:
        sums = np.zeros(gates * predictors * (predictors + 1))
        sums[total["place"].to_numpy()] = total["value"].to_numpy()
        mixer.precision, right = sums[: gates * predictors**2].reshape(gates, predictors, predictors), sums[gates * predictors**2 :].reshape(gates, predictors)
        mixer.weights = np.linalg.solve(mixer.precision, right[:, :, None])[:, :, 0]
    return mixer


# --- words by their codes ---------------------------------------------------------


def node_counts(paths: np.ndarray, often: np.ndarray) -> np.ndarray:
    """For each row of sorted ``paths``, the sum of ``often`` over the rows with the same one."""
    if not len(paths):
        return np.zeros(0)
    starts = np.flatnonzero(np.append(True, paths[1:] != paths[:-1]))
    return np.repeat(np.add.reduceat(often, starts), np.diff(np.append(starts, len(paths))))


@dataclass
class Vocabulary:
    """The coded words, numbered by their hashes in ascending order; the last number is the escape.

    A word's code is as many of the first bits of ``places`` as ``lengths`` says. Frequent
    words have short codes, and none begins with another."""

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, counts: np.ndarray, escapes: int) -> Vocabulary:
        order = np.argsort(hashes)
        often = np.append(counts[order], escapes).astype(np.float64)
        share = 0.75 * (often + 1) / (often + 1).sum() + 0.25 / len(often)
        places = ((np.cumsum(share) - share / 2) * (1 << CODE_BITS)).astype(np.int64)
        return Vocabulary(hashes[order], often, places, np.minimum(np.ceil(-np.log2(share)).astype(np.int64) + 1, CODE_BITS))

    def ids(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, len(self.hashes))

    def chances(self) -> np.ndarray:
        """By bit and word: how likely the code's next bit is, whatever came before."""
        now, out = node_counts(self.places >> CODE_BITS, self.counts), np.empty((CODE_BITS, len(self.counts)), dtype=np.float32)
        for bit in range(CODE_BITS):
            following = node_counts(self.places >> (CODE_BITS - bit - 1), self.counts)
            out[bit] = (following + 0.5) / (now + 1)
            now = following
        return out


def learned_vocabulary(counts: DataFrame) -> Vocabulary:
    """Codes for the words that occur more than once; the end of texts always has one."""
    found = _common(counts.where(f"count > 1 AND word <> {_END}"), "count", CODED_WORDS)
    total, ends = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("word") == _END, F.col("count"))), F.lit(0))).first()
    words, often = found["word"].to_numpy().view(np.uint64), found["count"].to_numpy()
    return Vocabulary.of(np.append(words, np.uint64(_END)), np.append(often, ends), total - ends - int(often.sum()))


def pairs_of(words: np.ndarray, rows: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Each word of several texts, and each end, together with the word before it, as one number."""
    end = int(vocabulary.ids(np.array([_END], dtype=np.uint64))[0])
    ids = np.full(len(words) + len(rows) - 1, end, dtype=np.int64)
    ids[np.arange(len(words)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))] = vocabulary.ids(words)
    return np.append(end, ids[:-1]) << ID_BITS | ids if len(ids) else ids


def count_pairs(documents: DataFrame, learned: Column, vocabulary: Vocabulary) -> DataFrame:
    """``pair``, ``count`` (occurrences in learned documents) and ``seen`` (in all) of every pair of words."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, _PIECE_BYTES):
            words, rows = word_hashes(batch.column("text"))
            pairs = pairs_of(words, rows, shared.value)
            known = np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), np.diff(rows) + 1)
            pairs, often = np.unique(pairs << 1 | known, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 1), pa.array(often * (pairs & 1)), pa.array(often)], ["pair", "count", "seen"])

    found = map_batches(texts_of(documents.withColumn("learned", learned), "learned"), run, "pair long, count long, seen long")
    return found.groupBy("pair").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of sorted pairs, cut only where the first word changes (a word has at most ``CODED_WORDS`` followers)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        first = batch.column("pair").to_numpy() >> ID_BITS
        if held and held[-1].column("pair")[-1].as_py() >> ID_BITS != first[0]:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
        start = int(np.searchsorted(first, first[-1]))
        if start:
            yield from pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks().to_batches()
            held = []
        held.append(batch.slice(start))
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


PAIR_GATES, PAIR_PREDICTORS = 48, 3


def pair_bits(pairs: np.ndarray, often: np.ndarray, vocabulary: Vocabulary, chances: np.ndarray, own: int = 0) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """For each bit of the codes: the rows that have it, the predictors' log-odds, and the gate.

    ``own`` is taken off the counts that predict a row, so that it does not predict itself."""
    first, word = pairs >> ID_BITS, pairs & ((1 << ID_BITS) - 1)
    often, length = often.astype(np.float64), vocabulary.lengths[word]
    # Two words whose codes begin alike are neighbours here, since places ascend with the numbers.
    path = first << CODE_BITS | vocabulary.places[word]
    now = node_counts(first, often)
    variety = node_counts(first, (often > 0).astype(np.float64)) / np.maximum(now, 1)
    kind = (variety > 0.1).astype(np.int64) + (variety > 0.3) + (variety > 0.6)
    for bit in range(CODE_BITS):
        following = node_counts(path >> (CODE_BITS - bit - 1), often)
        at = np.flatnonzero(length > bit)
        if not len(at):
            return
        same, other, chance = np.maximum(following[at] - own, 0), now[at] - following[at], np.minimum(chances[bit, word[at]].astype(np.float64), 1 - 1e-7)
        inputs = [np.log(chance / (1 - chance)), np.log((same + 0.3) / (other + 0.3)), np.log((same + 2 * chance) / (other + 2 * (1 - chance)))]
        yield at, inputs, np.minimum(np.log2(same + other + 1).astype(np.int64), 11) * 4 + kind[at]
        now = following


def learn_pairs(pairs: DataFrame, vocabulary: Vocabulary) -> Mixer:
    """Learn how to weight the predictors from all pairs in learned documents."""
    shared = pairs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, chances = Mixer(PAIR_GATES, PAIR_PREDICTORS), shared.value.chances()
        for batch in _whole_groups(batches):
            often = batch.column("count").to_numpy()
            for at, inputs, gate in pair_bits(batch.column("pair").to_numpy(), often, shared.value, chances, own=1):
                mixer.learn(inputs, gate, often[at])
        yield mixer.packed()

    return averaged(map_batches(pairs.where("count > 0").select("pair", "count"), run, "place long, value double"), PAIR_GATES, PAIR_PREDICTORS)


def price_pairs(pairs: DataFrame, vocabulary: Vocabulary, mixer: Mixer) -> DataFrame:
    """``pair``, ``seen`` and ``cost``, the natural logarithm of the second word's probability after the first."""
    shared = pairs.sparkSession.sparkContext.broadcast((vocabulary, mixer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, mixer = shared.value
        chances = vocabulary.chances()
        for batch in _whole_groups(batches):
            cost = np.zeros(batch.num_rows)
            for at, inputs, gate in pair_bits(batch.column("pair").to_numpy(), batch.column("count").to_numpy(), vocabulary, chances):
                cost[at] -= np.logaddexp(0, -mixer.odds(inputs, gate))
            yield pa.RecordBatch.from_arrays([batch.column("pair"), batch.column("seen"), pa.array(cost)], ["pair", "seen", "cost"])

    return map_batches(pairs, run, "pair long, seen long, cost double")


# --- spelled words ------------------------------------------------------------------

SPELLING_GATES, SPELLING_PREDICTORS = 8 * 8, 3


def letters_of(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words, each closed by a space, with the three before each in the same word as one number; and where each word starts."""
    sizes = last - first + 2
    starts = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(starts, sizes)
    letters = data[np.minimum(np.repeat(first, sizes) + place, len(data) - 1)].astype(np.int64)
    letters += 32 * ((letters >= 65) & (letters <= 90))
    letters[starts + sizes - 1] = 32
    known = letters.copy()
    for back in (1, 2, 3):
        known[back:] |= np.where(place[back:] >= back, letters[:-back], 0) << 8 * back
    return known, starts


class Speller:
    """Predicts the bytes of words bit by bit, from how often each bit was 1 after one, two and three bytes."""

    def __init__(self) -> None:
        self.counts = np.zeros((3 * SPELLING_SLOTS, 2), dtype=np.float32)
        self.mixer = Mixer(SPELLING_GATES, SPELLING_PREDICTORS)

    def bits(self, known: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, list[np.ndarray], np.ndarray]]:
        """For each of the eight bits: the counts' slots, the bits, the predictors' log-odds, and the gate."""
        letter, before = known & 255, known >> 8
        contexts = [mixed(((before & ((1 << 8 * size) - 1)) << 2 | size).astype(np.uint64)) for size in (1, 2, 3)]
        for bit in range(8):
            node, was = (1 << bit | letter >> (8 - bit)).astype(np.uint64), letter >> (7 - bit) & 1
            slots = [((c + node * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64) + i * SPELLING_SLOTS for i, c in enumerate(contexts)]
            pairs = [(self.counts[s, was], self.counts[s, 1 - was]) for s in slots]
            inputs = [np.log((same + 0.1) / (other + 0.1)) for same, other in pairs]
            yield slots, was, inputs, np.minimum(np.log2(pairs[2][0] + pairs[2][1] + 1).astype(np.int64), 7) * 8 + bit

    def learn(self, known: np.ndarray, block: int = 1 << 15) -> None:
        """Predict the letters in blocks, move the weights by what they were, and count them."""
        for start in range(0, len(known), block):
            for slots, was, inputs, gate in self.bits(known[start : start + block]):
                self.mixer.learn(inputs, gate)
                for s in slots:
                    np.add.at(self.counts.reshape(-1), s * 2 + was, 1)

    def costs(self, known: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        if not len(starts):
            return np.zeros(0)
        cost = np.zeros(len(known))
        for _, _, inputs, gate in self.bits(known):
            cost -= np.logaddexp(0, -self.mixer.odds(inputs, gate))
        return np.add.reduceat(cost, starts)


def learn_spelling(documents: DataFrame, vocabulary: Vocabulary) -> Speller:
    """Learn to spell from the words without a code in all ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller()
        for batch in pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            first, last, _ = word_edges(data, offsets)
            spelled = np.flatnonzero(shared.value.ids(hashes_between(data, first, last)) == len(shared.value.hashes))
            speller.learn(letters_of(data, first[spelled], last[spelled])[0])
        counts, weights = counts_of_task(speller.counts.ravel().astype(np.int64)), speller.mixer.packed()
        for batch, missing in ((counts, ("place", "value")), (weights, ("part", "counts"))):
            kinds = {"part": pa.int32(), "counts": pa.binary(), "place": pa.int64(), "value": pa.float64()}
            yield pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, t) if c in missing else batch.column(c) for c, t in kinds.items()], list(kinds))

    path = fresh_folder(documents.sparkSession, "spelling")
    map_batches(texts_of(documents), run, f"{COUNTS_SCHEMA}, place long, value double").write.parquet(path)
    found, speller = documents.sparkSession.read.parquet(path), Speller()
    speller.counts = summed_counts(found.where("part IS NOT NULL").select("part", "counts"), speller.counts.size).reshape(-1, 2).astype(np.float32)
    speller.mixer = averaged(found.where("place IS NOT NULL").select("place", "value"), SPELLING_GATES, SPELLING_PREDICTORS)
    return speller


# --- scores ---------------------------------------------------------------------------


def word_counts(documents: DataFrame) -> DataFrame:
    """Hash and count of every word of all documents, and of the ends of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, _PIECE_BYTES):
            ends = np.full(batch.num_rows, _END, dtype=np.uint64)
            words, counts = np.unique(np.concatenate([word_hashes(batch.column("text"))[0], ends]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return map_batches(texts_of(documents), run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _common(rows: DataFrame, often: str, limit: int) -> pa.Table:
    """The rows with the greatest numbers in column ``often``, ``limit`` at most."""
    size = F.floor(F.log2(often)).cast("int").alias("size")
    kept, least = 0, 62
    for row in sorted(rows.groupBy(size).agg(F.count("*").alias("rows")).collect(), reverse=True):  # 64 rows at most
        kept += row["rows"]
        if kept > limit:
            break
        least = row["size"]
    return rows.where(F.col(often) >= 2**least).toArrow()


def _common_values(rows: DataFrame, key: str, often: str, value: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys (ascending) and values of the most frequent rows."""
    found = _common(rows, often, limit)
    order = np.argsort(found[key].to_numpy())
    return found[key].to_numpy()[order], found[value].to_numpy()[order]


def _looked_up(keys: np.ndarray, held: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is held, and its value or 0."""
    if not len(held[0]):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(held[0], keys), len(held[0]) - 1)
    found = held[0][at] == keys
    return found, np.where(found, held[1][at], 0)


def _listed(keys: np.ndarray, rows: np.ndarray, n: int) -> pa.ListArray:
    """The keys of each of ``n`` rows as a list; ``rows`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), pa.array(keys))


def _priced(scored: DataFrame, costs: DataFrame) -> DataFrame:
    """``row`` and ``rare_cost``, the cost of all pairs in its list ``rare_pairs``."""
    spark, path = scored.sparkSession, fresh_folder(scored.sparkSession, "rare-pairs")
    rare = scored.select("row", F.explode("rare_pairs").alias("pair"))
    part = F.pmod(F.xxhash64("pair"), F.lit(_JOIN_PARTS))
    with shuffles_freed(spark):
        for i in range(_JOIN_PARTS):
            found = rare.where(part == i).join(costs.select("pair", "cost").where(part == i), "pair")
            found.groupBy("row").agg(F.sum("cost").alias("cost")).write.mode("append").parquet(path)
    return spark.read.schema("row long, cost double").parquet(path).groupBy("row").agg(F.sum("cost").alias("rare_cost"))


def score_documents(documents: DataFrame, costs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, speller: Speller) -> DataFrame:
    """Score every document with both models.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens with a count),
    ``train_tokens``, ``base_score`` and ``score``, both as log10 of the probability. NULL
    or empty text is only an end; repeated rows are scored each; other columns are ignored."""
    spark = documents.sparkSession
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    words, pairs = _common_values(counts, "word", "count", "count", COMMON_WORDS), _common_values(costs, "pair", "seen", "cost", COMMON_PAIRS)
    shared = spark.sparkContext.broadcast((vocabulary, speller, words, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, speller, common_words, common_pairs = shared.value
        for batch in pieces(batches):
            n = batch.num_rows
            data, offsets = text_bytes(batch.column("text"))
            first, last, rows = word_edges(data, offsets)
            words = hashes_between(data, first, last)
            text = np.repeat(np.arange(n), np.diff(rows) + 1)  # of each token, ends included
            pairs = pairs_of(words, rows, vocabulary)
            held, cost = _looked_up(pairs, common_pairs)
            score, pair_lists = np.bincount(text, cost, n), _listed(pairs[~held], text[~held], n)
            tokens = np.full(len(pairs), _END, dtype=np.uint64)
            places = np.arange(len(words)) + np.repeat(np.arange(n), np.diff(rows))
            tokens[places] = words
            spelled = np.flatnonzero((pairs & ((1 << ID_BITS) - 1))[places] == len(vocabulary.hashes))
            _, once, which = np.unique(words[spelled], return_index=True, return_inverse=True)
            spelling = speller.costs(*letters_of(data, first[spelled[once]], last[spelled[once]]))
            score += np.bincount(text[places[spelled]], spelling[which], n)
            held, often = _looked_up(tokens.view(np.int64), common_words)
            lists = _listed(tokens[~held].view(np.int64), text[~held], n)
            sums = np.bincount(text, np.log10(often + 1.0), n)
            known = np.bincount(text, held, n).astype(np.int64)
            columns = [batch.column("doc_id"), batch.column("row"), pa.array(np.diff(rows) + 1), pa.array(known), pa.array(sums), pa.array(score), lists, pair_lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_tokens", "n_common", "sum", "score", "rare", "rare_pairs"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    path = fresh_folder(spark, "scored-texts")
    numbered = texts_of(documents.withColumn("row", F.monotonically_increasing_id()), "doc_id", "row")
    map_batches(numbered, run, f"doc_id {kind}, row long, n_tokens long, n_common long, sum double, score double, rare array<long>, rare_pairs array<long>").write.parquet(path)
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"))
    priced = _priced(scored, costs)
    joined = scored.drop("rare", "rare_pairs").join(rare, "row", "left").join(priced, "row", "left").fillna(0, ["n_rare", "rare_sum", "rare_cost"])
    base = F.col("sum") + F.col("rare_sum") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return joined.select("doc_id", "n_tokens", (F.col("n_common") + F.col("n_rare")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), ((F.col("score") + F.col("rare_cost")) / np.log(10)).alias("score"))


def text_probabilities(documents: DataFrame) -> DataFrame:
    """Scores of all documents, learned from the rows outside fold 2 of 7.

    Adds ``held_out`` (whether the row is in that fold) to the columns of :func:`score_documents`."""
    with shuffles_freed(documents.sparkSession):
        return _text_probabilities(documents)


def _text_probabilities(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    words, counted, costs = (fresh_folder(spark, name) for name in ("word-counts", "word-pairs", "pair-costs"))
    word_counts(documents.where(~held_out)).write.parquet(words)
    counts = spark.read.parquet(words)
    vocabulary = learned_vocabulary(counts)
    speller = learn_spelling(documents.where(~held_out), vocabulary)
    count_pairs(documents, ~held_out, vocabulary).write.parquet(counted)
    pairs = spark.read.parquet(counted).repartition(F.shiftright("pair", ID_BITS)).sortWithinPartitions("pair")
    price_pairs(pairs, vocabulary, learn_pairs(pairs, vocabulary)).write.parquet(costs)
    used = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(counted)  # the costs have all pairs again
    used.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(used, True)
    scored = score_documents(documents, spark.read.parquet(costs), counts, vocabulary, speller)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Predict the languages of texts, also of texts that mix several.

Each word gets a score for each language from the short letter sequences in it, compared
with how often they occur in labelled texts. The script of a word first narrows the
languages down to those written in it. A Viterbi search then labels the words of a text: a
change of language costs a fixed penalty, so that single odd words do not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.batches import map_batches, pieces, text_bytes, texts_of
from strata.llm.words import LETTER, word_edges

#: First code points of the scripts that are told apart; each reaches to the next one.
SCRIPTS = {
    "latin": 0x0, "greek": 0x370, "cyrillic": 0x400, "armenian": 0x530, "hebrew": 0x590, "arabic": 0x600, "indic": 0x900,
    "thai": 0xE00, "tibetan": 0xF00, "georgian": 0x10A0, "hangul_jamo": 0x1100, "other": 0x1200, "latin_more": 0x1E00,
    "greek_more": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3100, "hangul": 0xAC00, "rare": 0xD7B0,
}
_SCRIPT_STARTS = np.array(list(SCRIPTS.values()))

#: Slots for hashed letter sequences (each up to four bytes).
SLOTS = 1 << 16
#: Log-probability lost by a change of language, and by a word in a script the language does not use.
SWITCH, WRONG_SCRIPT = 9.0, 8.0
#: A language uses a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.01

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[~LETTER] = 0


@dataclass
class LanguageModel:
    """Scores of letter sequences (one row for each language) and the scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def _sequences(data: np.ndarray) -> np.ndarray:
    """Slot of the sequence of up to four letters that ends at each byte; other characters end a sequence."""
    letters = _LOWER[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    letters[capital] += 32  # accented capitals of Latin-1
    code = letters.copy()
    for back in (1, 2, 3):
        code[back:] = code[back:] + (letters[:-back] << np.uint32(8 * back))
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def _scripts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Script of the first character of each word."""
    padded = np.concatenate([data, np.zeros(2, dtype=np.uint8)]).astype(np.int64)
    a, b, c = padded[first], padded[first + 1] & 0x3F, padded[first + 2] & 0x3F
    code = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 0x1F) << 6 | b, np.where(a < 0xF0, (a & 0xF) << 12 | b << 6 | c, 0x20000)))
    return np.searchsorted(_SCRIPT_STARTS, code, side="right") - 1


def train(documents: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text`` and ``lang``; rows without a language are left out.

    Each task counts its letter sequences and scripts; the counts of all tasks are added up
    by Spark. The result has at most 65,555 numbers for each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            first, _, rows = word_edges(data, offsets, LETTER)
            names, which = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            size = SLOTS + len(SCRIPTS)
            letters = LETTER[data]
            codes = (_sequences(data) + np.repeat(which * size, np.diff(offsets)))[letters], _scripts(data, first) + SLOTS + np.repeat(which * size, np.diff(rows))
            found = sum(np.bincount(c, minlength=size * len(names)) for c in codes).reshape(-1, size)
            for name, counted in zip(names.tolist(), found):
                totals[name] = totals.get(name, 0) + counted
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used, pa.int32()), pa.array(total[used])], ["lang", "slot", "count"])

    labelled = texts_of(documents.where(F.col("lang").isNotNull()), "lang")
    counts = map_batches(labelled, count, "lang string, slot int, count long").groupBy("lang", "slot").agg(F.sum("count").alias("count")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((len(languages), SLOTS + len(SCRIPTS)))
    if languages:
        row = np.searchsorted(languages, np.array(counts["lang"].to_pylist()))
        table[row, counts["slot"].to_numpy()] = counts["count"].to_numpy()
    else:
        return LanguageModel([], table, table)
    seen, scripts = table[:, :SLOTS] + 0.1, table[:, SLOTS:]
    logs = np.log(seen / seen.sum(axis=1, keepdims=True))
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, (logs - logs.mean(axis=0)).astype(np.float32), uses)


def word_scores(data: np.ndarray, first: np.ndarray, last: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Score of each word for each language."""
    slots = _sequences(data)
    slots_outside = ~LETTER[data]
    out = np.empty((len(first), len(model.languages)))
    for column, scores in enumerate(model.scores):
        each = scores[slots]
        each[slots_outside] = 0
        out[:, column] = np.add.reduceat(each, first) if len(first) else 0
    allowed = model.uses[:, _scripts(data, first)].T
    return out - WRONG_SCRIPT * (~allowed & allowed.any(axis=1, keepdims=True))


def label_words(scores: np.ndarray, rows: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Most probable language of each word, given word scores and the first word of each text.

    All texts are searched side by side, the longest ones first, one word at a time."""
    lengths = np.diff(rows)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = rows[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts with a word at each step
    best_before = np.zeros(len(scores), dtype=np.int32)
    switched = np.zeros(scores.shape, dtype=bool)
    state = np.zeros((len(starts), scores.shape[1]))
    for step in range(steps):
        at = starts[: running[step]] + step
        now = state[: running[step]]
        if step:
            best = now.argmax(axis=1)
            change = now.max(axis=1, keepdims=True) - switch
            best_before[at] = best
            switched[at] = change > now
            np.maximum(now, change, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), dtype=np.int32)
    current = state.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        at = starts[: running[step]] + step
        now = current[: running[step]]
        labels[at] = now
        current[: running[step]] = np.where(switched[at, now], best_before[at], now)
    return labels


def _spans(batch: pa.RecordBatch, model: LanguageModel) -> tuple[list[str], np.ndarray, pa.Array]:
    """Main language, its share of the letters, and the spans of each text."""
    data, offsets = text_bytes(batch.column("text"))
    first, last, rows = word_edges(data, offsets, LETTER)
    labels = label_words(word_scores(data, first, last, model), rows)
    texts = np.repeat(np.arange(batch.num_rows), np.diff(rows))
    letters = np.bincount(texts * len(model.languages) + labels, last - first + 1, batch.num_rows * len(model.languages)).reshape(batch.num_rows, -1)
    main, share = letters.argmax(axis=1), letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
    names = [model.languages[i] for i in main]
    plain = np.bincount(texts[data[first] < 128], minlength=batch.num_rows)
    for i in np.flatnonzero(plain == 0):  # symbols beyond ASCII are not letters
        if not any(map(str.isalpha, batch.column("text")[int(i)].as_py())):
            names[i], share[i] = "und", 0.0
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    opens = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (texts[1:] != texts[:-1])])) if len(labels) else np.zeros(0, dtype=np.int64)
    closes = np.concatenate([opens[1:], [len(labels)]])[: len(opens)] - 1
    base = characters[offsets[texts[opens]]]
    parts = [pa.array([model.languages[i] for i in labels[opens]], pa.string()), pa.array((characters[first[opens]] - base).astype(np.int32)), pa.array((characters[last[closes] + 1] - base).astype(np.int32))]
    spans = pa.ListArray.from_arrays(np.searchsorted(texts[opens], np.arange(batch.num_rows + 1)).astype(np.int32), pa.StructArray.from_arrays(parts, ["lang", "start", "end"]))
    return names, share, spans


def label_languages(documents: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """Predict the language of every text.

    Returns the columns ``keep`` (``text`` may be one; NULL is then empty), ``lang_pred`` (the language with most letters), ``score``
    (its share of the letters) and ``spans`` (language, start and end in characters). NULL
    text, text without letters and a model without languages give ``und``, score 0 and, but
    for symbols, no spans. Equal texts get equal results."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n = batch.num_rows
            names, share, spans = _spans(batch, model) if model.languages else (["und"] * n, np.zeros(n), pa.array([[]] * n, pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(names, pa.string()), pa.array(share), spans], [*keep, "lang_pred", "score", "spans"])

    added = StructType.fromDDL("lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>")
    return map_batches(texts_of(documents, *keep), run, StructType([documents.schema[c] for c in keep] + added.fields))


def fold(key: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def predict_languages(documents: DataFrame) -> DataFrame:
    """Languages of all documents, learned from those outside fold 1 of 3.

    Returns ``doc_id``, ``held_out`` (whether the row is in that fold), ``lang_pred``,
    ``score`` and ``spans``; see :func:`label_languages`."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = train(documents.where(~held_out))
    rows = label_languages(documents, model, "doc_id")
    return rows.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")

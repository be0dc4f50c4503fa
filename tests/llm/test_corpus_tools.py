"""Token alignment, source mixing and hard negatives against plain versions of their results, on made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import hard_negatives, mixing, token_alignment
from strata.llm.batches import map_batches

# All texts are made up for these tests.
TEXTS = [None, "", " ", "one", "  the  quick\n\nbrown fox's 12345 tokens", "日本語 ſtraße 😀 á", "a▁b", "<|endoftext|></s> x", "x" * 3000 + " " * 3000 + "y", "the quick brown fox " * 300]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(coder, text):
    """Groups of a text from the sets of token ends."""
    whole = (" " + (text or "")).encode()
    sides = [coder.a.rules.encode(whole.decode(), add_special_tokens=False).ids, coder.b.model.encode(text or "")]
    texts = [[side.texts[i] for i in ids] for side, ids in zip((coder.a, coder.b), sides)]
    if not text or any(b"".join(t) != whole for t in texts):
        return []
    ends = [np.cumsum([len(x) for x in t]).tolist() for t in texts]
    groups, start = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [e.index(end) + 1 for e in ends]
        groups.append([ids[a:b] for ids, a, b in zip(sides, start, stop)])
        start = stop
    return groups


def test_alignment_equals_the_plain_version(spark, paths):
    coder = token_alignment.vocabularies(*paths)
    rows = [(i, t, 0) for i, t in enumerate([*TEXTS, TEXTS[4]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a int")
    groups = {i: plain_groups(coder, t) for i, t, _ in rows}
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = set()
    for i, found in groups.items():
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in found)
        pairs = [(a[-1], b[-1]) for a, b in found]
        digest = hashlib.sha256(text.encode()).hexdigest() if found else ""
        want.add((i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs), digest))
    assert {tuple(r) for r in token_alignment.alignment_digests(documents, *paths).collect()} == want
    aligned = {r["doc_id"]: r for r in token_alignment.align_documents(documents, *paths).collect()}
    for i, found in groups.items():
        assert aligned[i]["a_ids"] == [x for a, _ in found for x in a]
        assert aligned[i]["b_ends"] == np.cumsum([len(b) for _, b in found]).tolist()
    assert token_alignment.alignment_digests(documents.limit(0), *paths).count() == 0


def test_pieces_of_a_merge_find_every_common_end():
    rng = np.random.default_rng(1)
    for steps in (1, 2, 3, 7, 50):
        for _ in range(200):
            a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in "ab")
            at_a, at_b = token_alignment.common_ends(a, b, steps)
            assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
    a_cuts, b_cuts = token_alignment.merge_borders(np.arange(0, 999, 3), np.arange(0, 999, 7), 50)
    assert set(np.diff(a_cuts + b_cuts)[:-1]) == {50}


def test_targets_share_what_a_source_cannot_take():
    assert mixing.target_sizes([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.target_sizes([10, 0, 1000, 1000]) == pytest.approx([20, 0, 995, 2000])  # the last can take 2000 of its 2495.8
    assert mixing.target_sizes([]) == [] and mixing.target_sizes([0, 0]) == [0, 0]


def test_shard_draws_add_up():
    totals = np.array([5000, 100, 7, 0, 9000])
    drawn = [mixing.shard_counts(shard, 28, 512, totals, 3) for shard in range(28)]
    assert sum(inside for _, inside in drawn).tolist() == totals.tolist()
    assert all((before + inside == after).all() for (before, inside), (after, _) in zip(drawn, drawn[1:]))
    assert {int(inside.sum()) for _, inside in drawn[:-1]} == {512}
    for size in (1, 2, 3, 5, 17, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 4)) == list(range(size))


def test_mix_takes_whole_targets(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(i % 90)), None if i % 3 == 0 else f"s{i % 5}", 1) for i in range(900)]
    rows += [rows[7], rows[90], (None, "no id here", "s1", 1), (901, None, "s2", 1), (902, "only one", "", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mixed_amounts(documents).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    for source in {r["source"] for r in found} - {""}:
        own = [r for r in found if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= mixing.BLOCK_WORDS
    assert Counter(map(tuple, found)) == Counter(map(tuple, mixing.mixed_amounts(documents.repartition(3)).collect()))
    # The texts of the mix hold each document's words as often as the amounts say.
    words = Counter(w.split("w")[0] for r in mixing.mixed_texts(documents).collect() for w in r["text"].split() if w.startswith("d"))
    taken = Counter()
    for r in found:
        if r["doc_id"] is not None and r["doc_id"] < 900:
            taken[f"d{r['doc_id']}"] += r["taken"]
    assert words == +taken
    assert mixing.mixed_amounts(documents.limit(0)).count() == 0


def plain_negatives(rows):
    """Every anchor against every row."""
    usable = {}
    for i, label, x in rows:
        if None not in (i, label, x) and all(v is not None and np.isfinite(v) for v in x):
            row = (label, [int(np.floor(256 * v)) for v in x])
            usable[i] = min(usable.get(i, row), row)
    width = max(len(x) for _, x in usable.values())
    vectors = {i: np.array(x + [0] * (width - len(x))) for i, (_, x) in usable.items()}
    out = set()
    for a in (i for i in usable if i % 50 == 0):
        score = {i: int(vectors[a] @ v) for i, v in vectors.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and usable[i][0] == usable[a][0]][:5]:
            near = [i for i in order if usable[i][0] != usable[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:3], 1)}
    return out


def test_hard_negatives_equal_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(4)), (rng.integers(-3, 9, 11) / 8).tolist()) for i in range(700)]  # few values, so many ties
    rows += [(700, None, [1.0]), (701, 1, None), (702, 1, [None, 1.0]), (703, 1, [float("nan")]), (704, 2, [float("inf")]), (705, 2, []), (750, 1, [2.0]), rows[50], rows[51], (None, 1, [1.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, id int")
    found = [tuple(r) for r in hard_negatives.hard_negatives(vectors).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(vectors.limit(0)).count() == 0


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    found = map_batches(texts, sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 4000 and max(r["bytes"] for r in found) < 5_000_000

"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Fixed rules find the standard forms exactly. Wider patterns propose further spans, which
may overlap: written-out e-mail addresses, local phone numbers, dotted card numbers and
IPv6 addresses. Boosted trees judge these by their format and the words around them, and
each kind has its own threshold, set on held-out examples for a wanted precision. A
proposal that overlaps a standard span or a better proposal is dropped.

Labelled personal data cannot be shipped, so the trees learn from examples that a seeded
generator writes from format templates.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm import boosting
from strata.llm.batches import map_batches, texts_of

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A failed match that starts at a digit fails from the digits after it too, so the
# patterns that start with digits look at the first digit of a run only.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Wider forms: (kind, what a text must hold, pattern). Every repetition is bounded, so
#: that long texts stay linear; most texts are passed over by the plain test before.
_DIGIT = re.compile("[0-9]")
_AT_DOMAIN = r"(?:@|\bat\b|\bAT\b) ?[\])}>]? ?[\w-]{1,40}(?: ?[\[({<]? ?(?:\.|\bdot\b|\bDOT\b) ?[\])}>]? ?[A-Za-z]{2,12}){1,3}"
PROPOSALS = (
    ("email", re.compile(_AT_DOMAIN), re.compile(r"(?<![\w.])[\w.+-]{1,40} ?[\[({<]? ?" + _AT_DOMAIN)),
    ("ip", re.compile("[0-9a-fA-F]:[0-9a-fA-F:]"), re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){2,7}(?::?[0-9A-Fa-f]{1,4}){1,6}(?![\w:])")),
    ("ip", re.compile(r"[\[(]\.[\])]"), re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?[\[(]\.[\])] ?[0-9]{1,3}){3}(?![\w.])")),
    ("card", _DIGIT, re.compile(r"(?<![\w.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![\w.])")),
    ("phone", _DIGIT, re.compile(r"(?<![\w.+-])(?:00[0-9]{1,3}[ .-]?)?\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![\w-])")),
)
#: Words before a span that speak for each kind, in the languages of the texts.
CUES = (
    re.compile(r"mail|contact|write|reach|courriel|correo", re.I),
    re.compile(r"\bip\b|host|server|address|adresse|login", re.I),
    re.compile(r"card|visa|master|amex|pay|carte|karte|tarjeta", re.I),
    re.compile(r"phone|\btel|call|fax|mobile|cell|\bsms|rufn|handy|llam|appel", re.I),
)
#: Words before a span that speak against personal data.
COUNTER_CUES = re.compile(r"version|page|isbn|order|invoice|section|date|table|score|price|total|chapter|\bno\b|since|until|from|between|build", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards carry."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all standard forms, by kind, then start."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        local = text[free:at]
        size = len(local) - len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if size else None
        free = domain.end() if domain else at + 1
        if domain:
            spans.append((0, at - size, free))
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def features(kind: int, text: str, start: int, end: int) -> list[float]:
    """Format and context of a proposed span."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    digits = re.sub(r"\D", "", span)
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        float(len(span)), float(len(digits)), float(len(groups)), float(max(groups, default=0)), float(groups[-1] if groups else 0),
        float(len(set(digits))), float("(" in span or "[" in span), float("@" in span), float("dot" in span.lower()), float("." in span), float("/" in span), float("-" in span), float(" " in span),
        float(13 <= len(digits) <= 19 and luhn(digits)), float(bool(re.match(r"(?:19|20)[0-9]{2}\b", span))), float(bool(re.search(r"\b(?:19|20)[0-9]{2}$", span))), float(span.startswith("0")),
        float(bool(CUES[kind].search(before))), float(bool(COUNTER_CUES.search(before))), float(span.count(":")), float(bool(re.search("[a-fA-F]", span))),
    ]


def examples(count: int, seed: int = 11) -> list[tuple[int, int, str]]:
    """Made-up lines with one proposal each: (label, kind, line). The proposal is the first match of its pattern."""
    rng = random.Random(seed)
    n = lambda size: "".join(rng.choice("0123456789") for _ in range(size))
    word = lambda: "".join(rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    fill = lambda: " ".join(word() for _ in range(rng.randint(1, 5)))

    def card() -> str:
        body = "4" + n(14)
        return next(body + d for d in "0123456789" if luhn(body + d))

    def quads(digits: str, mark: str) -> str:
        return mark.join(digits[i : i + 4] for i in range(0, 16, 4))

    def written_out() -> str:
        opened, closed = rng.choice((("[", "]"), ("(", ")"), ("", "")))
        return f"{word()}.{word()} {opened}at{closed} {word()} {opened}dot{closed} {rng.choice(('com', 'org', 'net', 'de'))}"

    real = (
        (0, ("mail", "contact", "write to", ""), written_out),
        (0, ("mail", "contact", "reach me at"), lambda: f"{word()} at {word()} dot {rng.choice(('com', 'org', 'net', 'fr'))}"),
        (0, ("mail", ""), lambda: f"{word()} @ {word()} . com"),
        (1, ("server", "ip", "host", ""), lambda: ":".join(f"{rng.randrange(4096, 65536):x}" for _ in range(8))),
        (1, ("server", "ip", ""), lambda: "[.]".join(str(rng.randrange(1, 256)) for _ in range(4))),
        (2, ("card", "visa", "pay with", ""), lambda: quads(card(), rng.choice("._/"))),
        (3, ("phone", "call", "tel", "fax", ""), lambda: f"({n(3)}) {rng.randrange(200, 999)}-{n(4)}"),
        (3, ("phone", "call", "tel", "mobile"), lambda: f"{rng.randrange(200, 999)}{(m := rng.choice(' .-'))}{rng.randrange(200, 999)}{m}{n(4)}"),
        (3, ("phone", "tel", "call"), lambda: f"0{n(3)} {n(3)} {n(4)}"),
        (3, ("tel", "phone", ""), lambda: f"00{rng.randrange(30, 60)} {n(3)} {n(3)} {n(4)}"),
    )
    other = (
        (0, ("", "we were"), lambda: f"{word()} at {word()}. {word()}"),
        (0, ("look", "meet"), lambda: f"{word()} at {word()}.{rng.choice(('The', 'And', 'It'))}"),
        (1, ("time", "from", ""), lambda: f"{n(2)}:{n(2)}:{n(2)}"),
        (2, ("order", "build", ""), lambda: quads(n(16), rng.choice("._/"))),
        (3, ("date", "since", "", "until"), lambda: f"{rng.randrange(1900, 2100)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"),
        (3, ("date", "", "from"), lambda: f"{rng.randrange(1, 29):02}.{rng.randrange(1, 13):02}.{rng.randrange(1900, 2100)}"),
        (3, ("page", "between", "section", ""), lambda: f"{n(rng.randint(2, 4))}-{n(rng.randint(2, 4))}"),
        (3, ("total", "table", "score", ""), lambda: " ".join(n(rng.randint(2, 5)) for _ in range(rng.randint(2, 5)))),
        (3, ("version", "price", ""), lambda: f"{n(2)}.{n(rng.randint(2, 4))}"),
        (3, ("isbn", "invoice", "order"), lambda: f"{n(3)}-{n(2)}-{n(5)}-{n(2)}"),
    )
    lines = []
    for i in range(count):
        label = i % 2
        kind, cues, make = rng.choice(real if label else other)
        lines.append((label, kind, f"{fill()} {rng.choice(cues)} {make()} {fill()}"))
    return lines


@functools.lru_cache(maxsize=1)
def detector(precision: float = 0.98, count: int = 6000) -> tuple[boosting.Trees, tuple[float, ...]]:
    """Trees and one threshold for each kind; a third of the examples is held out for the thresholds."""
    x, y, kinds = [], [], []
    for label, kind, line in examples(count):
        found = [m for k, _, pattern in PROPOSALS if KINDS.index(k) == kind for m in pattern.finditer(line)]
        if not found:
            raise ValueError(f"no pattern proposes anything in the example {line!r}")
        widest = max(found, key=lambda m: m.end() - m.start())
        x.append(features(kind, line, *widest.span()))
        y.append(label)
        kinds.append(kind)
    x, y, kinds = np.array(x), np.array(y), np.array(kinds)
    held = np.arange(len(y)) % 3 == 2
    trees = boosting.fit(x[~held], y[~held])
    p = trees.probability(x[held])
    return trees, tuple(max(0.5, boosting.threshold_for(p[kinds[held] == k], y[held][kinds[held] == k], precision)) for k in range(len(KINDS)))


def added_spans(text: str, taken: list[tuple[int, int, int]], model: tuple[boosting.Trees, tuple[float, ...]]) -> list[tuple[int, int, int]]:
    """Proposals that the trees accept and that overlap neither ``taken`` nor each other."""
    held = {needed: needed.search(text) for needed in {n for _, n, _ in PROPOSALS}}
    found = [(KINDS.index(kind), *m.span()) for kind, needed, pattern in PROPOSALS if held[needed] for m in pattern.finditer(text)]
    if taken and found:
        taken = sorted((start, end) for _, start, end in taken)
        starts = np.array([s for s, _ in taken])
        reach = np.maximum.accumulate([e for _, e in taken])
        found = [f for f in found if (i := int(np.searchsorted(starts, f[2]))) == 0 or reach[i - 1] <= f[1]]
    if not found:
        return []
    trees, thresholds = model
    p = trees.probability(np.array([features(k, text, s, e) for k, s, e in found]))
    kept: list[tuple[int, int, int]] = []
    good = sorted((s, -q, k, e) for (k, s, e), q in zip(found, p) if q >= thresholds[k])
    for s, _, k, e in good:
        if not kept or kept[-1][2] <= s:
            kept.append((k, s, e))
    return kept


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id``; the number of standard spans of each kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``); ``base_sha256``, the digest of the standard spans as
    kind:start:end in code points; and ``spans``, these and the added ones as text. NULL
    text is read as empty; documents without personal data are returned with zeros;
    repeated rows are judged each; other columns are ignored."""
    model = detector()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, joined = [], [], []
            for text in batch.column("text").to_pylist():
                base = standard_spans(text)
                counts.append([sum(k == kind for k, _, _ in base) for kind in range(len(KINDS))])
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                joined.append(_joined(sorted(base + added_spans(text, base, model))))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] if counts else [pa.array([], pa.int64())] * len(KINDS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(digests, pa.string()), pa.array(joined, pa.string())], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(texts_of(documents, "doc_id"), run, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")

"""Personal data in texts: exact patterns, plus a character tagger for other spellings.

The patterns find e-mail and IP addresses, card and phone numbers in their
usual form. A BiLSTM-CRF, trained on labelled spans, proposes further spans such
as cards grouped by dots, phone numbers without a plus sign or addresses with
``(at)``. A proposal counts if it passes its kind's own check (digit counts,
Luhn sum, number ranges) and touches no pattern span.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence_tagger import WINDOW, Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
STRIDE = WINDOW // 2
#: The tagger is trained on about this many labelled passages.
SAMPLE, EPOCHS = 500, 12
WINDOWS_AT_ONCE = 256

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_AT = re.compile(r"@|\(at\)|\[at\]", re.I)
_FOUR_DIGITS = re.compile(r"(?:[0-9][^0-9]*){4}")
_LOOSE_EMAIL = re.compile(r"[\w.%+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+", re.I)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(c) for c in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and start, in code points.

    Matches of a kind are leftmost and don't overlap; one that fails its check
    is dropped and not tried again in another way. Time is linear in the text.
    """
    spans: list[Span] = []
    if "@" in text:
        done = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                spans.append(("email", start, m.end()))
                done = m.end()
            else:
                done = max(done, m.start())
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _confirmed(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "email":
        return bool(_LOOSE_EMAIL.fullmatch(text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _window_starts(text: str) -> list[int]:
    """Starts of the windows that can hold a span: those with an at sign or four digits."""
    if not (_DIGIT.search(text) or _AT.search(text)):
        return []
    starts = range(0, max(1, len(text) - STRIDE), STRIDE)
    return [s for s in starts if _AT.search(text, s, s + WINDOW) or _FOUR_DIGITS.search(text, s, s + WINDOW)]


def _joined_tags(length: int, starts: Sequence[int], tags: np.ndarray) -> np.ndarray:
    """One tag per character: that of the window in which it lies deepest."""
    out, depth = np.zeros(length, dtype=np.int64), np.full(length, -1)
    middle = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    for s, row in zip(starts, tags):
        n = min(WINDOW, length - s)
        deeper = middle[:n] > depth[s:s + n]
        out[s:s + n][deeper], depth[s:s + n][deeper] = row[:n][deeper], middle[:n][deeper]
    return out


def _proposals(text: str, tags: np.ndarray, taken: list[Span]) -> list[Span]:
    cuts = np.flatnonzero(np.diff(tags, prepend=-1))
    found = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(tags)]):
        if not tags[a]:
            continue
        while a < b and not (text[a].isalnum() or text[a] in "+("):
            a += 1
        while a < b and not text[b - 1].isalnum():
            b -= 1
        whole = not (text[a - 1:a].isalnum() or text[b:b + 1].isalnum())
        kind = KINDS[tags[min(a, len(tags) - 1)] - 1] if a < b and tags[a] else None
        if kind and whole and _confirmed(kind, text[a:b]) and all(b <= s or a >= e for _, s, e in taken):
            found.append((kind, a, b))
    return found


def find_spans(texts: Sequence[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans and further spans of each text."""
    base = [pattern_spans(t) for t in texts]
    if tagger is None:
        return [(b, []) for b in base]
    more: list[list[Span]] = [[] for _ in texts]
    waiting: list[tuple[int, list[int]]] = []

    def tag() -> None:
        rows = symbols([texts[i][s:s + WINDOW] for i, starts in waiting for s in starts])
        tags = np.concatenate([tagger.decode(rows[k:k + WINDOWS_AT_ONCE]) for k in range(0, len(rows), WINDOWS_AT_ONCE)])
        at = 0
        for i, starts in waiting:
            more[i] = _proposals(texts[i], _joined_tags(len(texts[i]), starts, tags[at:at + len(starts)]), base[i])
            at += len(starts)
        waiting.clear()

    for i, t in enumerate(texts):
        if starts := _window_starts(t):
            waiting.append((i, starts))
            if sum(len(s) for _, s in waiting) >= WINDOWS_AT_ONCE:
                tag()
    if waiting:
        tag()
    return list(zip(base, more))


def _respelled(text: str, span: Span, rng: np.random.Generator) -> tuple[str, Span]:
    """A labelled passage with its span written in a way that the patterns don't know."""
    kind, a, b = span
    old = text[a:b]
    if kind == "email":
        new = old.replace("@", (" (at) ", "(at)", " [at] ")[rng.integers(3)])
    elif kind == "phone":
        new = old.lstrip("+") if rng.random() < 0.5 else "00" + old[1:]
    elif kind == "card":
        d = _digits(old)
        new = (". "[0] if rng.random() < 0.7 else "/").join(d[i:i + 4] for i in range(0, len(d), 4))
    else:
        new = old.replace(".", " . ")
    return text[:a] + new + text[b:], (kind, a, a + len(new))


def fit(passages: Sequence[tuple[str, Sequence[Span]]], seed: int = 3) -> Tagger | None:
    """Train a tagger on passages with labelled spans; None without any span.

    Passages are cut to one window. Each passage with a single span is also
    learned with that span respelled.
    """
    rng = np.random.default_rng(seed)
    rows = [(t, list(spans)) for t, spans in passages]
    rows += [(t, [s]) for t, s in (_respelled(t, spans[0], rng) for t, spans in rows if len(spans) == 1)]
    if not any(spans for _, spans in rows):
        return None
    y = np.zeros((len(rows), WINDOW), dtype=np.int64)
    for row, (_, spans) in zip(y, rows):
        for kind, a, b in spans:
            row[a:b] = KINDS.index(kind) + 1
    return Tagger.new(len(KINDS) + 1, rng).fit(symbols([t for t, _ in rows]), y, rng, EPOCHS)


def labelled_passages(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> list[tuple[str, list[Span]]]:
    """About ``sample`` passages of one window around digits and at signs, labelled by the patterns.

    Passages are chosen by their hash from all texts. One that cuts a span in
    two is left out.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t in batch.column(0).to_pylist():
                spans = pattern_spans(t)
                shift = hashlib.sha256(t[:1000].encode("utf-8", "replace")).digest()[0] % 32
                for m in re.finditer(r"[0-9]{3}|@", t):
                    a = max(0, m.start() - 20 - shift)
                    if out and out[-1]["end"] > m.start() and out[-1]["of"] == t[:20]:
                        continue
                    b = min(len(t), a + WINDOW)
                    inside = [(k, s - a, e - a) for k, s, e in spans if s < b and e > a]
                    if all(0 <= s and e <= b - a for _, s, e in inside):
                        out.append({"end": b, "of": t[:20], "passage": t[a:b], "spans": ",".join(f"{k}:{s}:{e}" for k, s, e in inside)})
            yield pa.RecordBatch.from_arrays([pa.array([o[c] for o in out], pa.string()) for c in ("passage", "spans")], names=["passage", "spans"])

    texts = docs.select(F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[0-9]{3}|@"))
    rows = (texts.mapInArrow(work, "passage string, spans string").withColumn("order", F.xxhash64("passage"))
            .dropDuplicates(["passage"]).orderBy("order", "passage").limit(sample).collect())
    read = lambda s: [(k, int(a), int(b)) for k, a, b in (x.split(":") for x in s.split(",") if x)]
    return [(r.passage, read(r.spans)) for r in rows]


def _listed(spans: Sequence[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, tagger: Tagger | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_more)`` per row.

    The four counts and the hash cover the pattern spans, ``spans`` lists those
    and the tagger's as ``kind:start:end``, ``n_more`` counts the latter. Null
    texts are empty.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([t or "" for t in batch.column(1).to_pylist()], tagger)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([_listed(base + more) for base, more in found], pa.string()), pa.array([len(more) for _, more in found], pa.int64())],
                names=["id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans", "n_more"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(work, f"id {dict(rows.dtypes)['id']}, {counts}, base_sha256 string, spans string, n_more long")

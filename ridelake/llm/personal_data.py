"""Personal data in texts: mail and network addresses, card and phone numbers.

Fixed formats are found by rule. A tagger trained on labelled spans adds those written
otherwise, such as phone numbers without the country sign. It reads overlapping windows
around every digit and @, since all kinds hold one or the other; where windows overlap, each
character takes its tag from the window in which it lies deepest.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import once, read, slices
from ridelake.llm.tagger import Tagger, train
from ridelake.llm.textblock import TextBlock

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<number:int,kind:string,start:int,end:int,base:boolean>>"
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+")
TRIGGERS = np.isin(np.arange(256), list(b"0123456789@"))

WINDOW, STEP, REACH = 96, 48, 24
#: Documents whose texts surround the spans the tagger is trained on, and windows made of them.
SAMPLE_DOCS = 300
SAMPLE_WINDOWS = 1_536


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _octet(digits: str) -> bool:
    """Whether a run of digits, of any length, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") <= 255


def valid(kind: int, text: str) -> bool:
    """Whether a span found for a kind can be of it."""
    digits = _digits(text)
    if KINDS[kind] == "email":
        return "@" in text
    if KINDS[kind] == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and _octet(p) for p in parts)
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def _emails(text: str) -> list[Span]:
    """From each @ back over the characters of a name, so that a long run is read once."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            out.append((0, start, last))
            at = text.find("@", last)
        else:
            at = text.find("@", at + 1)
    return out


def base_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in the fixed formats, by kind, then start."""
    out = _emails(text)
    out += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(map(_octet, m.groups()))]
    out += [(2, m.start(), m.end()) for m in _CARD.finditer(text) if valid(2, m[0])]
    out += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if valid(3, m[0])]
    return out


def numbers(text: str) -> np.ndarray:
    """Character numbers for the tagger; those beyond ASCII are letters alike."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, codes, 128).astype(np.int64)


def _made_up(r: random.Random) -> tuple[int, str]:
    """A made-up instance of a kind, or -1 and something that looks like one."""
    def n(k: int) -> str:
        return "".join(r.choice("0123456789") for _ in range(k))

    def word() -> str:
        return "".join(r.choice("aeioustrnldm") for _ in range(r.randint(3, 8)))

    kind = r.choice((-1, -1, 0, 1, 2, 3, 3))
    if kind == 0:
        return 0, f"{word()}{r.choice(['', '.' + word(), '.' + n(2), n(3)])}@{word()}{r.choice(['', n(1)])}.{r.choice(['example.com', 'org', 'net'])}"
    if kind == 1:
        return 1, ".".join(str(r.randint(0, 255)) for _ in range(4))
    if kind == 2:
        body = n(15)
        body += next(d for d in "0123456789" if luhn(body + d))
        return 2, r.choice(["", " ", "-", ".", "/"]).join(body[k : k + 4] for k in range(0, 16, 4))
    if kind == 3:
        return 3, r.choice(["", "+1 ", "+49 ", "0049 ", "001-"]) + r.choice([f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}", f"{n(3)} {n(3)} {n(4)}", f"{n(4)}/{n(7)}"])
    return -1, r.choice([
        f"20{n(2)}-0{r.randint(1, 9)}-1{n(1)}", f"{r.randint(1, 9)}.{n(1)}", f"{r.randint(1, 9)}.{n(1)}.{n(2)}", n(r.randint(1, 8)), f"{n(2)}:{n(2)}",
        f"{n(1)},{n(3)},{n(3)}", n(24), f"{n(3)}a{n(2)}f{n(4)}b{n(6)}c9{n(5)}", f"AKIA{n(3)}X{n(5)}Q{n(6)}", f"@{word()}", f"#{n(5)}", f"{n(4)}-{n(4)}", n(16),
    ])


def labelled_windows(texts: list[str], count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of text with made-up instances put in: character and tag numbers.

    Tag 0 is none; a kind has one tag for its first character and one for the others.
    """
    r = random.Random(seed)
    texts = [t for t in texts if t] or ["-"]
    chars, tags = np.full((count, WINDOW), 32), np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        text, marks = "", []
        while len(text) < WINDOW:
            carrier = r.choice(texts)
            at = r.randrange(len(carrier))
            text += carrier[at : at + r.randint(2, 50)] + r.choice([" ", " ", "\n", ": "])
            kind, made = _made_up(r)
            if kind >= 0:
                marks.append((kind, len(text), len(text) + len(made)))
            text += made + r.choice([" ", ", ", ". ", "\n"])
        chars[row] = numbers(text[:WINDOW])
        for kind, a, b in marks:
            tags[row, a:b] = 2 * kind + 2
            tags[row, a : a + 1] = 2 * kind + 1
    return chars, tags


def fit_tagger(docs: DataFrame, text: str = "text") -> Tagger:
    """Train on spans put into texts of at most ``SAMPLE_DOCS`` documents, those of least hash."""
    piece = F.regexp_replace(F.col(text), "[0-9@]", " ")
    rows = docs.where(F.length(text) > 0).select(F.xxhash64("doc_id").alias("h"), F.col("doc_id"), F.substring(text, 1, 2_000).alias(text))
    # Ids are chosen first, so that no task sends more texts than the sample holds.
    ids = rows.where(F.col("doc_id").isNotNull()).select("h", "doc_id").distinct().orderBy("h", "doc_id").limit(SAMPLE_DOCS)
    few = rows.join(F.broadcast(ids), ["h", "doc_id"]).groupBy("h", "doc_id").agg(F.min(piece).alias("piece")).collect()
    chars, tags = labelled_windows([x.piece for x in sorted(few)], SAMPLE_WINDOWS)
    return train(chars, tags, 129, 2 * len(KINDS) + 1)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in whole texts, from all windows that hold a digit or an @."""
    codes = [numbers(t) for t in texts]
    windows, places = [], []
    for at, (text, code) in enumerate(zip(texts, codes, strict=True)):
        done = 0
        for m in _TRIGGER.finditer(text):
            if m.end() <= done - REACH:
                continue
            start = max(0, m.start() - REACH, done - STEP)
            while True:
                row = np.full(WINDOW, 32)
                part = code[start : start + WINDOW]
                row[: len(part)] = part
                windows.append(row)
                places.append((at, start, len(part)))
                done = start + len(part)
                if done >= min(len(text), m.end() + REACH):
                    break
                start += STEP
    best = [np.zeros(len(c), np.int64) for c in codes]
    depth = [np.zeros(len(c), np.int64) for c in codes]
    inner = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1
    for k in range(0, len(windows), 512):
        tags = tagger.decode(np.array(windows[k : k + 512]))
        for row, (at, start, n) in zip(tags, places[k : k + 512], strict=True):
            deeper = inner[:n] > depth[at][start : start + n]
            best[at][start : start + n][deeper] = row[:n][deeper]
            depth[at][start : start + n][deeper] = inner[:n][deeper]
    return [_spans(text, tags) for text, tags in zip(texts, best, strict=True)]


def _spans(text: str, tags: np.ndarray) -> list[Span]:
    kinds = (tags + 1) // 2
    edges = np.flatnonzero((np.diff(kinds) != 0) | ((tags[1:] % 2 == 1) & (tags[1:] > 0))) + 1
    out = []
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(tags)], strict=True):
        if a < b and kinds[a]:
            own = text[a:b]
            a, b = a + len(own) - len(own.lstrip(" .,:;\n")), b - len(own) + len(own.rstrip(" .,:;\n-"))
            whole = not (a and text[a - 1].isalnum()) and not (b < len(text) and text[b].isalnum())
            if a < b and whole and valid(int(kinds[a]) - 1, text[a:b]):
                out.append((int(kinds[a]) - 1, a, b))
    return out


def all_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """Per text (kind, start, end, whether of a fixed format) of each span, by kind and start.

    A span of the tagger is added where no fixed format was found. A null text has no spans.
    """
    rows: list[list[tuple[int, int, int, bool]]] = [[] for _ in range(len(texts))]
    where = np.flatnonzero(TextBlock(texts).count(TRIGGERS)).tolist()
    given = [texts[k].as_py() for k in where]
    for k, own, more in zip(where, map(base_spans, given), tagged_spans(given, tagger), strict=True):
        added = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in own)]
        rows[k] = sorted([(*s, True) for s in own] + [(*s, False) for s in added])
    return rows


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with ``personal``, the spans of ``all_spans`` in code points; ``base`` marks the fixed formats."""

    @F.arrow_udf(SPANS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        out = [
            [{"number": n, "kind": KINDS[n], "start": a, "end": b, "base": base} for n, a, b, base in spans]
            for part in slices(texts) for spans in all_spans(part, tagger)
        ]
        kind = pa.struct([("number", pa.int32()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    return docs.withColumn("personal", find(F.col(text)))


def covered(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span replaced by its kind; of overlapping ones the first gives the kind."""
    last, parts = 0, []
    for n, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end > last:
            parts += [text[last:start], f"[{KINDS[n]}]"] if start >= last else []
            last = end
    return "".join(parts) + text[last:]


def redact(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as ``[email]``.

    Spans are found and covered in one step, so a task needs one Python worker and not two.
    """

    @F.arrow_udf("string")
    def cover(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            out += [covered(x.as_py(), spans) if spans else x.as_py() for x, spans in zip(part, all_spans(part, tagger), strict=True)]
        return pa.array(out, pa.string())

    return docs.withColumn(text, once(cover)(F.col(text)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("personal", lambda x: x["base"] & (x["kind"] == kind))).cast("bigint")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_tagger(docs))
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_joined(F.filter("personal", lambda x: x["base"])), 256).alias("base_sha256"), _joined(F.col("personal")).alias("spans"),
    )

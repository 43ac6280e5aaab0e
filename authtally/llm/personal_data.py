"""E-mail and IP addresses, card and phone numbers in text, also where they are disguised.

Plain identifiers are found in the text as it is. For the rest, a chain of rewriting rules turns
look-alike characters, spelled digits and written-out "at" and "dot" into what they stand for. Each
rewritten piece remembers where it came from, so what is found in the rewritten text is reported in
characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.texts import LOWER_ASCII, table

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The second alternative steps over digits that begin no address, so long runs of digits are read once.
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)|[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Characters that look like ASCII ones: full-width forms, digits of other scripts, Cyrillic and Greek letters.
LOOKALIKES = (
    {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
    | {chr(zero + d): str(d) for zero in (0x0660, 0x06F0, 0x0966) for d in range(10)}
    | dict(zip("авекмнорстухіјѕԁԛԝһ", "abekmhopctyxijsdqwh"))
    | dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS"))
    | dict(zip("αικνορτυχ", "aikvoptux"))
    | dict(zip("﹫․‐‑–", "@.---"))
    # Mathematical letters and digits: bold, italic, script and so on.
    | {chr(c): plain for c in range(0x1D400, 0x1D800) for plain in [unicodedata.normalize("NFKC", chr(c))] if plain.isascii() and plain.isalnum()}
)
LOOKALIKE_TABLE = str.maketrans(LOOKALIKES)
#: Mathematical characters as one range: a long list of characters makes every search slow.
LOOKALIKE = re.compile(f"[{''.join(re.escape(c) for c in LOOKALIKES if c < chr(0x1D400))}\U0001D400-\U0001D7FF]")

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "oh": "0",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
ANY_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
GAP = r"[\s,.-]{1,3}"
#: Four or more digits in a row of which the first is spelled; others may be written as digits.
SPELLED = re.compile(rf"{ANY_DIGIT}(?:{GAP}(?:{ANY_DIGIT}|[0-9]{{1,4}})(?![^\W_])){{3,}}")
SPELLED_PART = re.compile(rf"{ANY_DIGIT}|[0-9]")
PLUS = re.compile(r"(?:(?<![^\W_])plus\s{1,3}|\+\s{1,3})$")
ENDING = r"(?:com|org|net|edu|gov|info|biz|io|co|eu|uk|us|ca|au|de|fr|es|ch|it|nl|pl|mx|br|ar|in|jp|cn|ru)(?![^\W_])"
#: Any top-level domain; enough where an "at" stands before it and the "dot" is written out too.
ANY_ENDING = r"[a-z]{2,24}(?![^\W_])"
#: After these a "dot" is a thing to look at, unless a well-known ending follows.
DETERMINER = r"(?:the|an?|this|that|each|every|any|some|another|one|no|my|your|his|her|its|our|their)\s"
BARE_DOT, BRACKETED_DOT = r"\s{1,3}dot\s{1,3}", r"\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}"
#: Bracketed forms, and bare words where the rest of an address follows.
AT = (
    r"\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}|(?<=[\w])\s{1,3}at\s{1,3}(?=(?:[\w-]{1,63}" + BARE_DOT + "){1,4}" + ENDING
    + "|(?!" + DETERMINER + r")(?:[\w-]{1,63}(?:" + BARE_DOT + "|" + BRACKETED_DOT + ")){1,4}" + ANY_ENDING + ")"
)
DOT = (
    BRACKETED_DOT + r"|(?<=[\w])\s{1,3}dot\s{1,3}(?=" + ENDING + r"|[\w-]{1,63}\s{1,3}(?:dot|at)\s|[\w.+-]{1,63}@[\w-]{1,63}(?:\.|\s{1,3}dot\s))"
    + r"|(?<=[0-9])\s{1,3}dot\s{1,3}(?=[0-9])"
)
HIDDEN = "[​-‍⁠﻿­]"
DISGUISE = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})|(?P<hidden>{HIDDEN})")
#: A domain after an @, with dots that are still words.
NAMED_DOMAIN = re.compile(rf"@[\w-]{{1,63}}(?:(?:\.|{BARE_DOT})[\w-]{{1,63}}){{0,3}}(?:\.|{BARE_DOT}){ANY_ENDING}")
NAMED_DOT = re.compile(BARE_DOT)
HAS_DISGUISE = re.compile(rf"[\[({{<]\s{{0,3}}(?:at|@|\.)\s{{0,3}}[\])}}>]|{HIDDEN}")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @, back over the local part and on over the domain: every character is read once."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def identifiers(text: str) -> list[Span]:
    """(start, end, kind) of plain identifiers: for each kind leftmost matches that do not overlap."""
    found = [(a, b, "email") for a, b in emails(text)]
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if m[1] and all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m.groups()):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            if 14 <= m.end() - m.start() and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return found


class Rewriting:
    """A text under rewriting: pieces of the result with the source characters each one stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.sources = text, [0], [(0, len(text), False)]

    def apply(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace spans of the present text, in order. Within a kept piece characters stay one to one."""
        out, starts, sources, at, size = [], [], [], 0, 0
        for start, end, new in [*changes, (len(self.text), len(self.text), "")]:
            while at < start:
                i = bisect_right(self.starts, at) - 1
                stop = min(start, self.starts[i + 1] if i + 1 < len(self.starts) else len(self.text))
                a, b, changed = self.sources[i]
                starts.append(size)
                sources.append((a, b, True) if changed else (a + at - self.starts[i], a + stop - self.starts[i], False))
                out.append(self.text[at:stop])
                size, at = size + stop - at, stop
            if new:
                starts.append(size)
                sources.append((*self.source(start, end)[:2], True))
                out.append(new)
                size += len(new)
            at = end
        self.text, self.starts, self.sources = "".join(out), starts or [0], sources or [(0, 0, False)]

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source span of a span of the text, and whether any of it was rewritten."""
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, b = self.sources[i], self.sources[j]
        return a[0] if a[2] else a[0] + start - self.starts[i], b[1] if b[2] else b[0] + end - self.starts[j], any(s[2] for s in self.sources[i : j + 1])


def spelled_digits(text: str) -> list[tuple[int, int, str]]:
    changes = []
    for m in SPELLED.finditer(text):
        if m.start() and text[m.start() - 1].isalnum():
            continue
        if plus := PLUS.search(text, max(0, m.start() - 8), m.start()):
            changes.append((*plus.span(), "+"))
        parts = list(SPELLED_PART.finditer(text, *m.span()))
        # A gap between two digits belongs to the first of them.
        changes += [(p.start(), q, DIGIT_WORDS.get(p[0], p[0])) for p, q in zip(parts, [*(p.start() for p in parts[1:]), m.end()])]
    return changes


def disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only after rewriting. One that overlaps `plain` ones counts only if it holds them whole and more."""
    lower = text.encode(errors="replace").translate(LOWER_ASCII).decode()
    alike = not text.isascii() and LOOKALIKE.search(text)
    if alike:
        lower = lower.translate(LOOKALIKE_TABLE).encode(errors="replace").translate(LOWER_ASCII).decode()
    named = "dot" in lower or HAS_DISGUISE.search(lower)
    spelled = spelled_digits(lower)
    if not (alike or named or spelled):
        return []
    rewriting = Rewriting(lower)
    if spelled:
        rewriting.apply(spelled)
    if named:
        rewriting.apply([(*m.span(), {"at": "@", "dot": ".", "hidden": ""}[m.lastgroup]) for m in DISGUISE.finditer(rewriting.text)])
        rewriting.apply([(*dot.span(), ".") for m in NAMED_DOMAIN.finditer(rewriting.text) for dot in NAMED_DOT.finditer(rewriting.text, *m.span())])
    taken = sorted((a, b) for a, b, _ in plain)
    found = []
    for start, end, kind in identifiers(rewriting.text):
        a, b, changed = rewriting.source(start, end)
        b = a + len(text[a:b].rstrip())
        i = bisect_right(taken, (b - 1, len(text)))
        if (changed or text[a:b].translate(LOOKALIKE_TABLE) != text[a:b] or re.search(HIDDEN, text[a:b])) and all(a <= x[0] and x[1] <= b and x != (a, b) for x in taken[max(0, i - 4) : i] if x[1] > a):
            found.append((a, b, kind))
    return found


def find_in_text(text: str) -> list[dict[str, object]]:
    """All identifiers of a text by start, then kind."""
    plain = identifiers(text)
    marked = [(a, KINDS.index(k), b, False) for a, b, k in plain] + [(a, KINDS.index(k), b, True) for a, b, k in disguised(text, plain)]
    return [{"kind": KINDS[k], "start": a, "stop": b, "disguised": d} for a, k, b, d in sorted(marked)]


SPANS = "array<struct<kind: string, start: long, stop: long, disguised: boolean>>"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): the identifiers of each text, in characters. A null text has none."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("disguised", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([find_in_text(t) if t else [] for t in batch.column("text").to_pylist()], shape)], names=["doc_id", "spans"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, spans {SPANS}")


def mask(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets; of overlapping ones the first names the kind."""
    out, at = [], 0
    for span in find_in_text(text):
        if span["start"] >= at:
            out += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["stop"])
    return "".join(out) + text[at:] if out else text


def masked(documents: DataFrame) -> DataFrame:
    """`documents` with every identifier in `text` replaced by its kind in brackets; all other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array([t and mask(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document; counts and `base_sha256` cover the undisguised ones."""
    joined = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)))"
    counts = [f"cast(size(filter(plain, s -> s.kind = '{k}')) as long) as n_{k}" for k in KINDS]
    found = find_personal_data(table(spark, base, "documents")).selectExpr("doc_id", "spans as every", "filter(spans, s -> not s.disguised) as plain")
    return found.selectExpr("doc_id", *counts, f"sha2({joined.format('plain')}, 256) as base_sha256", f"{joined.format('every')} as spans", "cast(size(every) - size(plain) as long) as n_disguised")

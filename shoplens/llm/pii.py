"""Personal data in whole texts: plain and disguised e-mail, IP, card and phone numbers.

Detection runs twice over a text. The first pass reads the source as written.
The second pass reads a normalised copy in which look-alike characters, spelled
digits and written-out "at" and "dot" are undone; every rewrite keeps the source
range it stands for, so what is found there is reported at its exact place in
the source. The copy is made only for texts that show such a disguise.

Positions count code points; a span's end is exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# --- identifiers as written -------------------------------------------------

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    """Domains first, then the local part to their left: linear on long unbroken runs."""
    free = 0
    for domain in _AT_DOMAIN.finditer(text):
        head = text[free:domain.start()]
        local = len(head) - len(head.rstrip(_LOCAL_PART))
        if local:
            yield Span("email", domain.start() - local, domain.end())
        free = domain.end() if local else domain.start() + 1


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """All identifiers by kind, then by start; matches of one kind never overlap."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = (part.lstrip("0") for part in match[0].split("."))
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _NO_DIGIT.sub("", match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            found.append(Span("phone", *match.span()))
    return found


# --- identifiers in disguise ------------------------------------------------

# Cyrillic and Greek letters that look like Latin ones, and stand-ins for @ + - .
_LOOK_ALIKES = dict(zip(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅοανρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ﹫﹢‐‑‒–−․。",
    "aeopcyxijsdhqwABEKMHOPCTYXIJSoavpABEZHIKMNOPTYX@+-----..", strict=True))
_TO_LATIN = {ord(odd): plain for odd, plain in _LOOK_ALIKES.items()}
# Full-width forms lie at a fixed distance from ASCII; other scripts' digits have a value.
_TO_LATIN |= {code: chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}
_TO_LATIN |= {code: str(int(chr(code))) for code in range(0x80, 0x1FC00)
              if chr(code).isdecimal()}
# The last three equal i and s when case is ignored.
_TELLING_CHARS = frozenset(map(chr, _TO_LATIN)) | set("ıİſ")

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = {word: str(value % 10) for value, word in enumerate(
    "zero one two three four five six seven eight nine "
    "null eins zwei drei vier fünf sechs sieben acht neun "
    "zéro un deux trois quatre cinq six sept huit neuf "
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split())}
_WORD = "(?:" + "|".join(_DIGIT_WORDS) + ")"

_DOT = r"(?:\s{0,3}[\[({]\s?(?:dot|punkt|point|punto|\.)\s?[\])}]\s{0,3}|\s{1,3}(?:dot|punkt|punto)\s{1,3})"
_BOXED_AT = r"\s{0,3}[\[({]\s?(?:at|ät|arobase|arroba|@)\s?[\])}]\s{0,3}"
# A bare "at" is prose unless written-out dots lead to a top-level domain. Many of these
# are everyday words too, so "at the dot in" is prose where "at firma dot in" is not.
_ENDINGS = "com|net|org|edu|gov|info|io|eu|uk|de|fr|es"
_MORE_ENDINGS = "|".join(
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs "
    "bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz dj dk dm do dz ec ee eg "
    "er et fi fj fk fm fo ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu "
    "id ie il im in iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls "
    "lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng "
    "ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc "
    "sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt "
    "tv tw tz ua ug us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw "
    "app asia biz blog cat cloud dev int jobs mil mobi museum name online pro shop site store tech "
    "tel travel xyz".split())
_BEFORE_NOUN = "a|an|the|this|that|each|every|any|one|my|your|his|her|its|our|their|which"
_BARE_AT = (rf"\s{{1,3}}at\s{{1,3}}(?!(?:{_BEFORE_NOUN}){_DOT}(?:{_MORE_ENDINGS})\b)"
            rf"(?=[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{0,3}}"
            rf"{_DOT}(?:{_ENDINGS}|{_MORE_ENDINGS})\b)")
_WRITTEN_OUT = re.compile(rf"(?P<at>{_BOXED_AT}|{_BARE_AT})|(?P<dot>{_DOT})", re.I)
_BOXED = re.compile(
    r"[\[({]\s?(?:at|ät|arobase|arroba|@|dot|punkt|point|punto|\.)\s?[\])}]", re.I)
_TOKEN = re.compile(r"\w+")
_TELLING_WORDS = frozenset(_DIGIT_WORDS) | {"dot", "punkt", "punto"}
_DISGUISE = re.compile(
    rf"{_WRITTEN_OUT.pattern}|(?P<plus>\bplus\s(?={_WORD}\b))"
    rf"|\b(?P<digit>{_WORD})\b(?:[ -]{{1,3}}(?={_WORD}\b))?", re.I)
_REPLACEMENT = {"at": "@", "dot": ".", "plus": "+"}


class Rewritten(NamedTuple):
    """A normalised text and, for each of its pieces, the source range behind it."""

    text: str
    starts: list[int]
    sources: list[tuple[int, int, bool]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        first = bisect_right(self.starts, start) - 1
        last = bisect_right(self.starts, end - 1) - 1
        low, _, kept = self.sources[first]
        begin = low + (start - self.starts[first]) * kept
        low, high, kept = self.sources[last]
        return begin, low + end - self.starts[last] if kept else high


def undo_disguises(text: str) -> Rewritten:
    """Rewrite look-alikes, spelled digits, "at" and "dot"; remember where each piece was."""
    text = text.translate(_TO_LATIN)  # one character for one: positions stay
    parts: list[str] = []
    starts: list[int] = []
    sources: list[tuple[int, int, bool]] = []
    length = done = 0

    def add(piece: str, low: int, high: int, kept: bool) -> None:
        nonlocal length
        if piece:
            parts.append(piece)
            starts.append(length)
            sources.append((low, high, kept))
            length += len(piece)

    for match in _DISGUISE.finditer(text):
        add(text[done:match.start()], done, match.start(), True)
        word = match["digit"]
        piece = _DIGIT_WORDS[word.lower()] if word else _REPLACEMENT[match.lastgroup]
        add(piece, match.start(), match.end("digit") if word else match.end(), False)
        done = match.end()
    add(text[done:], done, len(text), True)
    return Rewritten("".join(parts), starts, sources)


def looks_disguised(text: str) -> bool:
    """Cheap test that lets most texts skip the rewriting; true for all that it changes."""
    return bool(_BOXED.search(text)
                or not text.isascii() and not _TELLING_CHARS.isdisjoint(text)
                or not _TELLING_WORDS.isdisjoint(_TOKEN.findall(text.lower())))


def _outside(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> str:
    """What a range holds outside the sorted, disjoint ranges ``taken``."""
    parts = []
    at = bisect_right(taken, start, key=lambda span: span[1])
    while at < len(taken) and taken[at][0] < end:
        parts.append(text[start:taken[at][0]])
        start = taken[at][1]
        at += 1
    return " ".join([*parts, text[start:end]])


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only in the normalised text, or go on there beyond a plain one.

    One spelled digit beside a plain number, as in "+49 30 123456 two times", is prose.
    """
    if not looks_disguised(text):
        return []
    taken: list[tuple[int, int]] = []
    for start, end in sorted((span.start, span.end) for span in plain):
        if taken and start < taken[-1][1]:
            taken[-1] = taken[-1][0], max(end, taken[-1][1])
        else:
            taken.append((start, end))
    rewritten = undo_disguises(text)
    found = []
    for span in identifiers(rewritten.text):
        start, end = rewritten.source_span(span.start, span.end)
        added = _outside(text, start, end, taken)
        words = _TOKEN.findall(added.lower())
        if len(added) == end - start or len(words) > 1 or words and words[0] not in _DIGIT_WORDS:
            found.append(Span(span.kind, start, end))
    return found


# --- columns ------------------------------------------------------------------

def _listed(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_spans(text: Column) -> Column:
    """Struct of two strings, ``plain`` and ``every``: spans as kind:start:end, comma-joined.

    ``plain`` holds identifiers as written, ``every`` those in disguise too.
    A null text is read as an empty one.
    """

    @F.pandas_udf("plain string, every string")
    def spans(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            plain = identifiers(value or "")
            rows.append((_listed(plain), _listed(plain + disguised_identifiers(value or "", plain))))
        return pd.DataFrame(rows, columns=["plain", "every"])

    return spans.asNondeterministic()(text)  # searched once, however often it is used


def mask(text: Column) -> Column:
    """The text with each identifier replaced by its kind, such as ``<EMAIL>``.

    Where identifiers of several kinds overlap, their whole range is replaced
    by the kind that starts first. Null stays null.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([None if value is None else mask_text(value) for value in texts],
                         dtype=object)

    return masked.asNondeterministic()(text)  # masked once, however often it is used


def mask_text(text: str) -> str:
    plain = identifiers(text)
    spans = sorted(plain + disguised_identifiers(text, plain), key=lambda s: (s.start, -s.end))
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(docs: DataFrame) -> DataFrame:
    """Identifiers of every document: counts, a digest of the plain spans, and all spans.

    One row per input row, repeated rows included; counts and digest cover the
    identifiers as written. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = docs.select("doc_id", find_spans(F.col("text")).alias("found"))
    plain = F.col("found.plain")
    return found.select(
        "doc_id",
        *[F.regexp_count(plain, F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}")
          for kind in KINDS],
        F.sha2(plain, 256).alias("base_sha256"),
        F.col("found.every").alias("spans"))

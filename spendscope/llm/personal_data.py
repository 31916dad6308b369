"""Find personal data in texts, also where it is disguised.

Plain e-mail addresses, IPv4 addresses, card and phone numbers are found by
their patterns.  Then a chain of small transducers rewrites the text: letters
and digits of other scripts that look like ASCII ones, invisible characters,
digits written as words, and "at" and "dot" in place of the signs.  Each one
keeps, for every character it writes, the source characters it came from, so
that what the same patterns find in the result is reported as a span of the
original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.textbatch import slices
from spendscope.sources.files import read_table, spread

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only at a number's first digit finds the same matches without rescanning long numbers.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like the ASCII letter below them.
_LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХЅІЈаеорсухіјѕһӏԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαγινορυհոսօցɑɡɩ",
    "ABEKMHOPCTXSIJaeopcyxijshldqwABEZHIKMNOPTYXayivopuhnuogagi",
)
_SPELLED = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_DIGIT_WORD = "|".join(_SPELLED)
# Not up to an "@": a name in front of it ends at its own word.
_DIGIT_WORDS = re.compile(rf"\b(?:{_DIGIT_WORD})\b(?:[ -]+(?:{_DIGIT_WORD})\b(?!@))*", re.IGNORECASE)
_AT = re.compile(r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+(?=[A-Za-z0-9-]+(?:\s*[\[({<]\s*dot\s*[\])}>]\s*|\s+dot\s+)[A-Za-z0-9])", re.IGNORECASE)
_DOT = re.compile(r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])", re.IGNORECASE)
# Accented Latin letters and common punctuation disguise nothing.
_DISGUISE = re.compile(rf"[^\x00-\x7F\u00A1-\u00A9\u00AB\u00AC\u00AE-\u00B1\u00B4-\u00B8\u00BB\u00BF-\u024F\u2010-\u2027]|[\[({{<]\s*(?:at|dot|\.|@)\s*[\])}}>]|\sdot\s|\b(?:{_DIGIT_WORD})(?:[ -]+(?:{_DIGIT_WORD})\b|[ -]*[0-9.+()\[\]])|[0-9.+()\[\]][ -]*(?:{_DIGIT_WORD})\b", re.IGNORECASE)

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Is the last digit the right check digit?"""
    odd = digits[-1::-2]
    even = digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address, found from its sign: the longest name before it that no earlier address took."""
    taken, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            taken = domain.end()
            yield start, taken
        at = text.find("@", max(at + 1, taken))


def plain_spans(text: str) -> list[Span]:
    """The personal data that is written plainly: start, end and kind, in order."""
    spans = [(a, b, 0) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*match.span(), 2))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append((*match.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


class Traced:
    """A text, and for each of its characters the source span it stands for."""

    def __init__(self, text: str, starts: list[int], ends: list[int]):
        self.text, self.starts, self.ends = text, starts, ends

    def replace(self, pattern: re.Pattern, write) -> Traced:
        """Put ``write(match)`` in place of each match; its characters stand for the whole match."""
        out, starts, ends, done = [], [], [], 0
        for match in pattern.finditer(self.text):
            a, b = match.span()
            new = write(match)
            out += (self.text[done:a], new)
            starts += self.starts[done:a] + [self.starts[a]] * len(new)
            ends += self.ends[done:a] + [self.ends[b - 1]] * len(new)
            done = b
        out.append(self.text[done:])
        return Traced("".join(out), starts + self.starts[done:], ends + self.ends[done:])


class _Folding(dict):
    """Code points by what they look like; None for invisible ones.  Filled as characters come up."""

    def __missing__(self, code: int) -> int | None:
        c = chr(code)
        digit, folded = unicodedata.digit(c, None), unicodedata.normalize("NFKC", c)
        if code < 128:
            self[code] = code
        elif digit is not None:
            self[code] = ord(str(digit))
        elif unicodedata.category(c) == "Cf":
            self[code] = None
        else:
            self[code] = ord(folded) if len(folded) == 1 and folded < "\x80" else ord(c.translate(_LOOKALIKES))
        return self[code]


def _plain_characters(text: str, folding: _Folding) -> Traced:
    """ASCII in place of look-alikes, without invisible characters."""
    out = text.translate(folding)
    starts = list(range(len(text)))
    if len(out) < len(text):
        starts = [i for i in starts if folding[ord(text[i])] is not None]
    return Traced(out, starts, [i + 1 for i in starts])


def disguised_spans(text: str) -> list[Span]:
    """What the patterns find once the disguises are undone, as spans of ``text``."""
    if not _DISGUISE.search(text):
        return []
    traced = _plain_characters(text, _Folding())
    traced = traced.replace(_AT, lambda _: "@").replace(_DOT, lambda _: ".")
    traced = traced.replace(_DIGIT_WORDS, lambda m: "".join(_SPELLED[w.lower()] for w in re.findall(r"[A-Za-z]+", m[0])))
    return [(traced.starts[a], traced.ends[b - 1], kind) for a, b, kind in plain_spans(traced.text)]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans: a disguised one counts unless a plain one of its kind covers it."""
    plain = plain_spans(text)
    starts, ends = [[[s[side] for s in plain if s[2] == kind] for kind in range(len(KINDS))] for side in (0, 1)]
    more = []
    for a, b, kind in disguised_spans(text):
        # Plain spans of a kind never overlap, so only the last one that begins in time can cover it.
        last = bisect_right(starts[kind], a) - 1
        if last < 0 or ends[kind][last] < b:
            more.append((a, b, kind))
    return plain, sorted(plain + more, key=lambda s: (s[0], s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, b, kind in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in ``docs`` (``doc_id``, ``text``; further columns are ignored).

    Returns ``doc_id``, the number of plain finds of each kind, ``plain`` (the
    plain spans) and ``spans`` (all spans), both as ``kind:start:end`` in code
    points, end exclusive, ordered by start.  One row per input row; a null or
    empty text holds nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [find_spans(text or "") for text in part.column("text").to_pylist()]
                counts = [pa.array([sum(k == kind for *_, k in plain) for plain, _ in found], pa.int64()) for kind in range(len(KINDS))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array([written(p) for p, _ in found]), pa.array([written(s) for _, s in found])],
                    names=["doc_id", *(f"n_{kind}" for kind in KINDS), "plain", "spans"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return spread(docs.select("doc_id", "text")).mapInArrow(run, f"doc_id {kind}, {counts}, plain string, spans string")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")

"""Finds personal data in plain and in disguised form, at exact source offsets.

Plain identifiers come from one rule per kind. For disguised ones the text is
rewritten by small transducers (look-alike letters, spelled digits, "at" and
"dot" in words), each of which records where every rewritten character came
from. The same rules then run on the rewritten text, and their spans are mapped
back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Look-alikes of ASCII characters: Cyrillic and Greek letters, and other forms of the signs.
_LOOKALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТХІЈЅοαΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠﹫．。․＋﹢－‐‑–", "aeopcyxijsABEKMHOPCTXIJSoaABEZHIKMNOPTYX@@...++----", strict=True))
_LOOKALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}  # full-width ASCII
#: Characters that take no room.
_INVISIBLE = "­​‌‍⁠﻿"
_ODD = re.compile(f"[{''.join(map(re.escape, _LOOKALIKES))}{_INVISIBLE}]")

#: Digits in English, German, French and Spanish.
_DIGITS = {
    word: str(i)
    for language in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for i, word in enumerate(language.split())
}
_DIGIT = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + "|[0-9]+)"
#: Seven digits or more, at least some of them in words.
_SPELLED = re.compile(rf"(?:\b(?:plus|más|mas)[ -]+|\+ ?)?\b{_DIGIT}(?:[ ,-]{{1,2}}(?:{_DIGIT}|dot|point|punkt|punto)\b){{6,}}", re.I)
#: What every spelled number has, and takes little time to look for.
_DIGIT_WORDS = frozenset(_DIGITS)
_TWO_DIGITS = re.compile(rf"\b(?:{'|'.join(_DIGITS)})[ ,-]{{1,2}}(?:{'|'.join(_DIGITS)}|[0-9])", re.I)
_SPELLED_PART = re.compile(r"[^\W\d_]+|[0-9]+|\+|[ ,-]+")
_DOT_WORD = r"(?:\s*[\[({<]\s*(?:dot|punkt|punto|point|\.)\s*[\])}>]\s*|\s+(?:dot|punkt|punto)\s+|\.)"
_AT_WORD = r"(?:\s*[\[({<]\s*(?:at|ät|arroba|arobase|@)\s*[\])}>]\s*|\s+(?:at|arroba|arobase)\s+)"
#: "name at example dot com": plain words for "at" count only if a "dot" in words follows.
_DISGUISED_AT = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}(?P<at>\s*[\[({{<]\s*(?:at|ät|arroba|arobase|@)\s*[\])}}>]\s*)[A-Za-z0-9-]{{1,63}}(?:{_DOT_WORD}[A-Za-z0-9-]{{2,63}})+"
    rf"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}(?P<word>{_AT_WORD}|@)[A-Za-z0-9-]{{1,63}}(?:\s*[\[({{<]\s*(?:dot|punkt|punto|point|\.)\s*[\])}}>]\s*|\s+(?:dot|punkt|punto)\s+)[A-Za-z0-9-]{{2,63}}(?:{_DOT_WORD}[A-Za-z0-9-]{{2,63}})*",
    re.I,
)
_DOT = re.compile(_DOT_WORD, re.I)
_TRIGGER = re.compile(r"[\[({<]\s*(?:at|ät|arroba|arobase|@|dot|punkt|punto|point|\.)\s*[\])}>]", re.I)
_DOT_WORDS = frozenset(("dot", "punkt", "punto"))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_plain(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind, leftmost and without overlap, by the plain rules."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    at, free = text.find("@"), 0
    while at >= 0:
        # Everything before "@" that may stand in a name belongs to the address.
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found["email"].append((start, free))
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            found["card"].append(m.span())
    for m in _PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            found["phone"].append(m.span())
    return found


class Rewritten:
    """A text with replaced stretches, and the way back to its source."""

    def __init__(self, text: str):
        self.text = text
        self.starts, self.sources, self.whole = [0], [0], [False]  # by stretch: its start here, in the source, and if it maps as a whole
        self.source_end = len(text)

    def replace(self, changes: list[tuple[int, int, str]]) -> "Rewritten":
        """Applies (start, end, new text) changes, which are in order and apart."""
        out, text, at = Rewritten(""), [], 0
        out.starts, out.sources, out.whole, out.source_end = [], [], [], self.source_end
        size = 0

        def keep(a: int, b: int) -> None:
            nonlocal size
            k = bisect_right(self.starts, a) - 1
            while a < b:
                end = min(b, self.starts[k + 1] if k + 1 < len(self.starts) else b)
                out.starts.append(size)
                out.sources.append(self.sources[k] if self.whole[k] else self.sources[k] + a - self.starts[k])
                out.whole.append(self.whole[k])
                size, a, k = size + end - a, end, k + 1

        for start, end, new in [*changes, (len(self.text), len(self.text), "")]:
            keep(at, start)
            text += [self.text[at:start], new]
            if new:
                out.starts.append(size)
                out.sources.append(self.source(start))
                out.whole.append(True)
                size += len(new)
            at = end
        out.text = "".join(text)
        return out

    def source(self, at: int) -> int:
        """Where the character at ``at`` came from; the source's end for the end of the text."""
        if at >= len(self.text):
            return self.source_end
        k = bisect_right(self.starts, at) - 1
        return self.sources[k] if self.whole[k] else self.sources[k] + at - self.starts[k]


def reveal(text: str) -> Rewritten | None:
    """The text without disguises, or None if nothing in it looks disguised."""
    out = Rewritten(text)
    if not text.isascii() and (odd := [(m.start(), m.end(), _LOOKALIKES.get(m[0], "")) for m in _ODD.finditer(text)]):
        out = out.replace(odd)
    spelled, words = [], out.text.lower().replace(",", " ").replace("-", " ").split()
    maybe = not _DIGIT_WORDS.isdisjoint(words) and _TWO_DIGITS.search(out.text)
    for m in _SPELLED.finditer(out.text, max(0, maybe.start() - 80)) if maybe else ():
        for part in _SPELLED_PART.finditer(m[0]):
            word, span = part[0].lower(), (m.start() + part.start(), m.start() + part.end())
            if word in _DIGITS:
                spelled.append((*span, _DIGITS[word]))
            elif word in ("plus", "más", "mas", "dot", "point", "punkt", "punto"):
                spelled.append((*span, "+" if word in ("plus", "más", "mas") else "."))
            elif not word[0].isalnum() and word != "+":
                spelled.append((*span, ""))
    if spelled:
        out = out.replace(spelled)
    if not _DOT_WORDS.isdisjoint(words) or _TRIGGER.search(out.text):
        changes = []
        for m in _DISGUISED_AT.finditer(out.text):
            a, b = m.span("at") if m["at"] else m.span("word")
            changes.append((a, b, "@"))
            changes += [(d.start(), d.end(), ".") for d in _DOT.finditer(out.text, b, m.end()) if d[0] != "."]
        if changes:
            out = out.replace(changes)
    return out if out.text != text else None


def find_all(text: str) -> tuple[dict[str, list[tuple[int, int]]], dict[str, list[tuple[int, int]]]]:
    """The plain spans, and these with the disguised ones that touch none of their kind."""
    plain = find_plain(text)
    every = {kind: list(spans) for kind, spans in plain.items()}
    clear = reveal(text)
    if clear:
        for kind, spans in find_plain(clear.text).items():
            known = plain[kind]
            for a, b in spans:
                start, end = clear.source(a), clear.source(b - 1) + 1
                k = bisect_right(clear.starts, b - 1) - 1
                if clear.whole[k]:  # the span ends in a replaced stretch: all of it belongs to the span
                    end = clear.source(clear.starts[k + 1]) if k + 1 < len(clear.starts) else clear.source_end
                k = bisect_left(known, (end,))  # plain spans before k start before this one ends
                if (not k or known[k - 1][1] <= start) and (len(every[kind]) == len(known) or every[kind][-1][1] <= start):
                    every[kind].append((start, end))
            every[kind].sort()
    return plain, every


def personal_data(texts: Column) -> Column:
    """Array of (kind, start, stop, plain) structs, by kind and start; offsets are
    code points and ``stop`` is exclusive. Null and empty texts give an empty array."""
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("stop", IntegerType()), StructField("plain", IntegerType())])

    @F.pandas_udf(ArrayType(span))
    def find(values: pd.Series) -> pd.Series:
        out = []
        for text in values:
            plain, every = find_all(text or "")
            known = {k: set(spans) for k, spans in plain.items()}
            out.append([{"kind": k, "start": a, "stop": b, "plain": int((a, b) in known[k])} for k in KINDS for a, b in every[k]])
        return pd.Series(out, dtype=object)

    return find(texts)


def mask_personal_data(documents: DataFrame, column: str = "text") -> DataFrame:
    """Replaces every span found in ``column`` by its kind in brackets, as in ``[email]``.

    Spans that overlap are masked together, under the kind of the first. Null texts stay null.
    """

    @F.pandas_udf(StringType())
    def mask(values: pd.Series) -> pd.Series:
        out = []
        for text in values:
            spans = sorted((a, b, k) for k, found in find_all(text)[1].items() for a, b in found) if text else []
            parts, at = [], 0
            for a, b, kind in spans:
                if a >= at:
                    parts += [text[at:a], f"[{kind}]"]
                at = max(at, b)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return documents.withColumn(column, mask(column))

"""Personal data in whole texts, disguised forms included, as spans of the source text.

Plain emails, addresses, card and phone numbers are found first.  Then a chain
of transducers rewrites what people do to hide them: look-alike letters and
digits, "at" and "dot", spelled digits.  Each transducer keeps, for every piece
it rewrote, where that piece stood, so a span found in the normalised text maps
back to the source characters it came from.  Where a disguise hides only part of
an identifier, the plain rest and the whole are both reported.

A bare "at" stands for "@" only before a domain with a disguised dot further on:
"jo at mail.example dot org" is an address, while "look at example.org" and "jo
at example.org" read alike and count as prose.

Nulls and odd input: a null or empty text has no spans; null and repeated ids
are kept; positions count code points and ends are exclusive; other columns are
ignored.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken in whole runs, so a long run without a dot is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    """From each "@", back over the local part and on over the domain: linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(match: re.Match) -> str:
    return _NOT_DIGIT.sub("", match[0])


def find_plain(text: str) -> dict[str, list[Span]]:
    """Spans of each kind as they are written, leftmost first and without overlap."""
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m)) <= 19 and _luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m)) <= 15],
    }


class _LookAlikes(dict):
    """Code point to the ASCII character it stands for, decided when first met."""

    #: Cyrillic and Greek letters that are drawn like Latin ones.
    LETTERS = dict(zip("аеорсхуіјѕһԁАВЕКМНОРСТХІЈЅοανρτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcxyijshdABEKMHOPCTXIJSoavptABEZHIKMNOPTYX"))

    def __missing__(self, point: int) -> int | str:
        letter = chr(point)
        plain = self.LETTERS.get(letter) or unicodedata.normalize("NFKC", letter)
        if unicodedata.digit(letter, None) is not None:
            plain = str(unicodedata.digit(letter))
        self[point] = plain if point > 127 and len(plain) == 1 and plain.isascii() else point
        return self[point]


_LOOK_ALIKES = _LookAlikes()


class Rewritten:
    """A text after a transducer, with the pieces that changed and where they were before."""

    def __init__(self, text: str, pattern: re.Pattern, write: Callable[[re.Match], str]):
        out, done, size = [], 0, 0
        self._new, self._old = [(0, 0)], [(0, 0)]  # ends of changed pieces, after and before
        for match in pattern.finditer(text):
            plain = write(match)
            size += match.start() - done
            out += text[done:match.start()], plain
            self._new.append((size, size + len(plain)))
            self._old.append(match.span())
            size, done = size + len(plain), match.end()
        self.text = "".join([*out, text[done:]])
        self.changed = len(self._new) > 1

    def source(self, span: Span) -> Span:
        """The span in the text before; a changed piece counts whole."""
        start, end = span
        at = bisect_right(self._new, (start, float("inf"))) - 1
        (_, new_end), (old_start, old_end) = self._new[at], self._old[at]
        begin = old_start if start < new_end else old_end + start - new_end
        at = bisect_right(self._new, (end - 1, float("inf"))) - 1
        (_, new_end), (_, old_end) = self._new[at], self._old[at]
        return begin, old_end if end <= new_end else old_end + end - new_end


#: Spelled digits.
_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_SPELLED = "|".join(_DIGITS)
_OPEN, _SHUT = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_SHUT}|\s{{1,3}}dot\s{{1,3}})"

#: In order: (a word without which it can't apply, pattern, what it writes).
_TRANSDUCERS: list[tuple[tuple[str, ...], re.Pattern, Callable[[re.Match], str]]] = [
    (("at", "@"), re.compile(rf"(?i){_OPEN}(?:at|@){_SHUT}|(?<=[a-z0-9])\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]+(?:\.[a-z0-9-]+)*{_DOT}[a-z0-9])"), lambda m: "@"),
    (("dot", "."), re.compile(rf"(?i)(?<=[a-z0-9]){_DOT}(?=[a-z0-9])"), lambda m: "."),
    (("plus",), re.compile(rf"(?i)\bplus\s{{1,3}}(?=[0-9]|(?:{_SPELLED})\b)"), lambda m: "+"),
    (tuple(_DIGITS), re.compile(rf"(?i)\b(?:{_SPELLED})(?:[\s,-]{{1,3}}(?:{_SPELLED}))*\b"),
     lambda m: "".join(_DIGITS[w.lower()] for w in re.findall("[A-Za-z]+", m[0]))),
]


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans of each kind that only show after normalising and lie in no plain span of the kind."""
    now = text if text.isascii() else text.translate(_LOOK_ALIKES)
    steps, lower = [], now.lower()
    for words, pattern, write in _TRANSDUCERS:
        if any(w in lower for w in words):
            step = Rewritten(now, pattern, write)
            if step.changed:
                steps.append(step)
                now = step.text
    found = {kind: [] for kind in KINDS}
    if now == text:
        return found
    for kind, spans in find_plain(now).items():
        taken = plain[kind]
        for span in spans:
            for step in reversed(steps):
                span = step.source(span)
            near = bisect_right(taken, (span[0], float("inf")))
            if not near or taken[near - 1][1] < span[1]:
                found[kind].append(span)
    return found


def listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): counts and checksum of plain spans, and all spans.

    ``n_disguised`` counts the spans that only showed after normalising.
    """

    def found(batches):
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                plain = find_plain(text)
                more = find_disguised(text, plain)
                rows.append((*(len(plain[k]) for k in KINDS), hashlib.sha256(listed(plain).encode()).hexdigest(),
                             listed({k: plain[k] + more[k] for k in KINDS}), sum(map(len, more.values()))))
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(x, t) for x, t in zip(columns, kinds))],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])

    return docs.select("doc_id", "text").mapInArrow(
        found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")

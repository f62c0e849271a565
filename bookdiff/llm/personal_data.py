"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Texts are searched as they are and once more after undoing disguises: letters and
digits of other scripts that look alike, digits spelled as words, and "at" and
"dot" in place of the signs. Every rewritten piece remembers where it came from,
so what is found in the rewritten text is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# An e-mail address is found from its @ outwards, so a long run without @ is read once.
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only keeps the search from starting again inside the same digits.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other alphabets that look like Latin ones.
LOOKALIKES = dict(
    zip(
        "аеорсухіјѕԁһӏкмтвнАВЕКМНОРСТУХІЈЅαοрνιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeopcyxijsdhlkmtbhABEKMHOPCTYXIJSaopviABEZHIKMNOPTYX",
    )
)
SPELLED = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
DIGIT_WORD = "|".join(SPELLED)
FOREIGN = re.compile(r"[^\x00-ͯḀ-‧‰-⃏]")
BRACKETED = re.compile(r"\[\s*(at|dot|@|\.)\s*\]|\(\s*(at|dot|@|\.)\s*\)|\{\s*(at|dot|@|\.)\s*\}|<\s*(at|dot)\s*>", re.I)
PLAIN_AT = re.compile(r"(?<=[a-z0-9])(\s+at\s+)(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({<]\s*(?:dot|\.)))", re.I)
PLAIN_WORD = re.compile(r"\s(?:at|dot)\s", re.I)
PLAIN_DOT = re.compile(r"(?<=[a-z0-9])(\s+dot\s+)(?=[a-z0-9])", re.I)
DIGITS = re.compile(rf"(?:\bplus[\s-]+)?\b(?:{DIGIT_WORD}|[0-9])(?:[\s,-]+(?:{DIGIT_WORD}|[0-9]))+\b", re.I)
# One spelled digit is rewritten only beside a spelled dot, as in addresses.
LONE_DIGIT = re.compile(rf"\b(?:{DIGIT_WORD})\b(?=\s+dot\s)|(?<=\bdot\s)(?:{DIGIT_WORD})\b", re.I)
DIGIT_TOKEN = re.compile(rf"plus|{DIGIT_WORD}|[0-9]", re.I)
HINT = re.compile(rf"\b(?:dot|{DIGIT_WORD})\b|[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]", re.I)

Span = tuple[int, int, str]


def find_plain(text: str) -> list[Span]:
    """``(start, end, kind)`` of everything undisguised, by start, then kind."""
    return _sorted([*_emails(text), *_ips(text), *_cards(text), *_phones(text)])


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """What only shows once disguises are undone, without what lies inside ``plain`` of the same kind.

    A find that reaches further stays, as the undisguised one is only a part of it.
    """
    clear, places = undisguise(text)
    if clear == text:
        return []
    starts = [p[0] for p in places]

    def source(position: int, end: bool) -> int:
        at, start, stop, moved = places[bisect_right(starts, position - end) - 1]
        return (stop if end else start) if moved else start + position - at

    taken = {kind: [(a, b) for a, b, k in plain if k == kind] for kind in KINDS}
    found = []
    for a, b, kind in find_plain(clear):
        start, end = source(a, False), source(b, True)
        # "Open at 9 dot 30" is no address: where plain words stand for the signs, it ends in letters.
        if kind == "email" and PLAIN_WORD.search(text, start, end) and not clear[clear.rfind(".", a, b) + 1 : b].isalpha():
            continue
        if not _covered(taken[kind], start, end):
            found.append((start, end, kind))
    return found


def undisguise(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text with disguises undone, and where its pieces come from.

    A piece is ``(position in the result, source start, source end, rewritten)``
    and reaches to the next one. White space around a rewritten sign goes with it.
    """
    folded = FOREIGN.sub(lambda m: _lookalike(m[0]), text) if not text.isascii() else text
    pieces: list[tuple[int, int, str]] = []
    if HINT.search(folded):
        for pattern, sign in ((BRACKETED, None), (PLAIN_AT, "@"), (PLAIN_DOT, ".")):
            for m in pattern.finditer(folded):
                word = next((g for g in m.groups() if g), "").strip().lower()
                start, end = m.span() if sign else _with_spaces(folded, *m.span())
                pieces.append((start, end, sign or {"at": "@", "dot": "."}.get(word, word)))
        for m in (*DIGITS.finditer(folded), *LONE_DIGIT.finditer(folded)):
            tokens = [t.lower() for t in DIGIT_TOKEN.findall(m[0])]
            if any(t in SPELLED for t in tokens):
                pieces.append((*m.span(), "".join("+" if t == "plus" else SPELLED.get(t, t) for t in tokens)))
    out, places, at, size = [], [], 0, 0
    for start, end, clear in sorted(pieces, key=lambda p: (p[0], -p[1])):
        if start < at:
            continue
        for a, b, piece, moved in ((at, start, folded[at:start], False), (start, end, clear, True)):
            if piece:
                places.append((size, a, b, moved))
                out.append(piece)
                size += len(piece)
        at = end
    places.append((size, at, len(text), False))
    return "".join([*out, folded[at:]]), places


def _with_spaces(text: str, start: int, end: int) -> tuple[int, int]:
    """The same place with the white space around it."""
    while start and text[start - 1].isspace():
        start -= 1
    while end < len(text) and text[end].isspace():
        end += 1
    return start, end


def _lookalike(sign: str) -> str:
    """The ASCII sign that this one passes for, if it is one sign; else the sign itself."""
    if sign in LOOKALIKES:
        return LOOKALIKES[sign]
    if (digit := unicodedata.decimal(sign, None)) is not None:
        return str(digit)
    plain = unicodedata.normalize("NFKC", sign)
    return plain if len(plain) == 1 and plain.isascii() else sign


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = _local_start(text, done, at)
        if start < at and (m := DOMAIN.match(text, at)):
            yield start, m.end(), "email"
            done = m.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def _local_start(text: str, done: int, at: int) -> int:
    """Where the run of name signs that ends at the @ begins, not before ``done``."""
    step = 64
    while True:
        low = max(done, at - step)
        breaks = [m.end() for m in NOT_LOCAL.finditer(text, low, at)]
        if breaks or low == done:
            return breaks[-1] if breaks else done
        step *= 4


def _ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield *m.span(), "ip"


def _cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 37:
            digits = [int(d) for d in m[0] if d.isdigit()]
            if 12 <= len(digits) <= 19 and _luhn(digits):
                yield *m.span(), "card"


def _luhn(digits: list[int]) -> bool:
    """Whether the check digit is right: from the right, every second digit counts double."""
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _phones(text: str) -> Iterator[Span]:
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                yield *m.span(), "phone"


def _covered(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the spans, which are in order and apart, holds all from ``start`` to ``end``."""
    i = bisect_right(spans, start, key=lambda s: s[0])
    return i > 0 and spans[i - 1][1] >= end


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPAN = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"


def find(text: Column | str) -> Column:
    """All spans of each whole text by start, then kind; code points, end exclusive.

    Empty for null and empty texts. ``disguised`` marks those found only after
    undoing disguises. Spans of different kinds may overlap, and a disguised span
    may hold an undisguised one of its kind that is a part of it.
    """

    @F.arrow_udf(SPAN)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
        )
        for texts in batches:
            yield pa.array([_rows(t.as_py() or "") for t in texts], kind)

    return of(text)


def _rows(text: str) -> list[dict]:
    plain = find_plain(text)
    hidden = set(find_disguised(text, plain))
    return [
        {"kind": k, "start": a, "end": b, "disguised": (a, b, k) in hidden} for a, b, k in _sorted([*plain, *hidden])
    ]


def redact(text: Column | str) -> Column:
    """The text with every span replaced by its kind in angle brackets, such as ``<email>``; null stays null."""

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([None if t.as_py() is None else _redact(t.as_py()) for t in texts], pa.string())

    return of(text)


def _redact(text: str) -> str:
    """Overlapping spans go together, under the kind of the first."""
    out, done = [], 0
    for row in _rows(text):
        if row["start"] >= done:
            out += [text[done : row["start"]], f"<{row['kind']}>"]
        done = max(done, row["end"])
    return "".join([*out, text[done:]])

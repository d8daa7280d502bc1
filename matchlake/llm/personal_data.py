"""Detect plain and obfuscated PII: email addresses, IP addresses, card and phone numbers.

The detectors run on the original text and again on a normalized copy. Three transducers normalize
homoglyphs, spelled-out digits, and obfuscated "at" and "dot". Every replacement is recorded, so
spans in the normalized text can be mapped back to offsets in the original.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.llm.batches import map_text_batches, to_python_strings

KINDS = ("email", "ip", "card", "phone")

# Map Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухіјѕАВЕКМНОРСТУХІЈЅ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‒–—−。",
    "abekmhopctyxijsABEKMHOPCTYXIJS" "aikvopuABEZHIKMNOPTYX" "-----.",
)
# The names of the digits from 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Digit names treated as articles or pronouns when they appear alone next to a numeral.
_AMBIGUOUS_DIGIT_NAMES = frozenset({"un", "uno"})

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_IP_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_UNCOMMON_CHARACTER = r"[^\x00-\x7f\xc0-\xff]"
_DIGIT_NAME = rf"(?:{'|'.join(_DIGITS)})\b"
_SPELLED_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
# Treat a bare "at" as ordinary prose unless the domain after it is also obfuscated.
_SPELLED_AT = (
    rf"(?: ?[\[({{<] ?(?:at|@) ?[\])}}>] ?| @ | at (?=[a-z0-9.-]++{_SPELLED_DOT}))"
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_FIELDS = {"kind": "string", "start": "int32", "end": "int32", "disguised": "bool"}

_Span = tuple[str, int, int, bool]


def find_pii_spans(text: str | Column) -> Column:
    """Return the PII spans in a text, sorted by kind (in ``KINDS`` order), then by start offset.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive).
    ``disguised`` is true if the span is only detected after normalization. Spans may overlap. Null
    or empty text has no spans. Rows are processed independently, in time linear in their length.
    """
    arrow_type = pa.list_(pa.struct(_SPAN_FIELDS))
    return map_text_batches(
        lambda texts: pa.array(_find_spans_in_batch(texts), arrow_type),
        _SPANS_SCHEMA,
        text,
    )


def redact_pii(text: str | Column) -> Column:
    """Replace each PII span with ``<KIND>``, merging overlapping spans and preserving nulls."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, to_python_strings(texts), _find_spans_in_batch(texts)),
            pa.string(),
        )

    return F.when(F.isnotnull(text), map_text_batches(redact_batch, "string", text))


class _Transducer(NamedTuple):
    """A rewrite rule. ``hint`` is a fast Arrow regex prefilter that matches any applicable text."""

    hint: str
    pattern: re.Pattern
    replace: Callable[[re.Match], str]


def _find_spans_in_batch(texts: pa.Array) -> Iterator[list[_Span]]:
    hints = [
        pc.match_substring_regex(texts, rule.hint).to_pylist() for rule in _TRANSDUCERS
    ]
    return map(_find_spans, to_python_strings(texts), zip(*hints))


def _find_spans(text: str, hints: tuple[bool, ...]) -> list[_Span]:
    is_obfuscated = dict.fromkeys(_detect_pii(text), False)
    rewrites = []
    for transducer, hint_matched in zip(_TRANSDUCERS, hints):
        if (hint_matched or rewrites) and (
            rewrite := _Rewrite(text, transducer)
        ).text != text:
            rewrites.append(rewrite)
            text = rewrite.text
    for kind, start, end in _detect_pii(text) if rewrites else ():
        for rewrite in reversed(rewrites):
            start = rewrite.source_of(start)[0]
            end = rewrite.source_of(end - 1)[1]
        is_obfuscated.setdefault((kind, start, end), True)
    sorted_spans = sorted(
        is_obfuscated, key=lambda span: (KINDS.index(span[0]), span[1:])
    )
    return [(*span, is_obfuscated[span]) for span in sorted_spans]


class _Rewrite:
    """A transducer's output text, with an offset mapping back to the source."""

    def __init__(self, source: str, transducer: _Transducer):
        # One (output start, output end, source start, source end) tuple per replacement.
        self._edits = [(0, 0, 0, 0)]

        def replace_and_record(match: re.Match) -> str:
            replacement = transducer.replace(match)
            if replacement != match[0]:
                _, last_end, _, last_source_end = self._edits[-1]
                start = last_end + match.start() - last_source_end
                self._edits.append((start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(replace_and_record, source)

    def source_of(self, offset: int) -> tuple[int, int]:
        """Return the source span that produced the output character at ``offset``."""
        edit_index = bisect_right(self._edits, offset, key=lambda edit: edit[0]) - 1
        _, end, source_start, source_end = self._edits[edit_index]
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if character.isdecimal():
        return str(int(character))
    if unicodedata.category(character) == "Cf":
        return ""
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() else character


def _normalize_digits(match: re.Match) -> str:
    digit_names = match[0].lower()
    context = match.string[max(match.start() - 2, 0) : match.end() + 2]
    if digit_names in _AMBIGUOUS_DIGIT_NAMES and re.search("[0-9] | [0-9]", context):
        return match[0]
    return "".join(_DIGITS.get(name, name) for name in re.split("[ -]", digit_names))


def _normalize_symbol(match: re.Match) -> str:
    return {"at": "@", "dot": ".", "plus": "+"}[match.lastgroup]


_TRANSDUCERS = (
    _Transducer(
        _UNCOMMON_CHARACTER, re.compile(_UNCOMMON_CHARACTER), _normalize_character
    ),
    _Transducer(
        rf"(?i)\b{_DIGIT_NAME}",
        re.compile(rf"(?i)\b{_DIGIT_NAME}(?:[ -]{_DIGIT_NAME})*+"),
        _normalize_digits,
    ),
    _Transducer(
        r"(?i)[\[({<] ?(at|@|dot|\.)| @ | dot |plus [0-9]",
        re.compile(
            rf"(?ai)(?P<at>{_SPELLED_AT})|(?P<dot>{_SPELLED_DOT})|(?P<plus>\bplus (?=[0-9]))"
        ),
        _normalize_symbol,
    ),
)


def _detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    yield from _find_emails(text)
    if not any(digit in text for digit in string.digits):
        return
    for match in _IP.finditer(text):
        if all(map(_IP_OCTET.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails by scanning back from each domain; a forward search is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(digits[::-2])) % 10 == 0


def _mask_spans(text: str, spans: list[_Span]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])

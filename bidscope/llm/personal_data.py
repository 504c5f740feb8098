"""Personal data in text: strict patterns, and a conditional random field beside them.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and
international phone numbers. The field labels every word by its shape and surroundings,
and so also finds what the patterns miss: local phone numbers, account numbers, names,
street addresses, birth dates and secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from bidscope.llm.text import slices, texts
from bidscope.llm.word_field import WordField, WordScores, train_field

#: The small labelled table: a made-up sentence a line, personal data as [kind:text].
LABELLED_SPANS = Path(__file__).with_name("labelled_spans.txt")

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "id", "account", "birth_date", "name", "address", "secret")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A match can only start where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            yield Span("email", start, end)
        else:
            end = max(end, at)
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then by place.

    Of each kind, matches do not overlap and the leftmost counts. One that fails its
    check (parts of an IP address at most 255, 13 to 19 card digits that pass Luhn's
    test, 9 to 15 phone digits) is dropped, and its text is not searched again.
    """
    if not _TELLING.search(text):
        return []
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(Span("phone", *match.span()))
    return found


def _apart(found: list[Span], strict: list[Span]) -> list[Span]:
    """Those of ``found`` that overlap no span of ``strict``."""
    strict = sorted(strict, key=lambda span: span.start)
    starts, ends = [span.start for span in strict], [0, *accumulate((span.end for span in strict), max)]
    return [span for span in found if ends[bisect_left(starts, span.end)] <= span.start]


def _find(batches: Iterator[pa.RecordBatch], field: WordField) -> Iterator[pa.RecordBatch]:
    scores = WordScores(field)
    for batch in slices(batches):
        rows, found = texts(batch.column("text")), []
        for text, labelled in zip(rows, field.spans(rows, scores), strict=True):
            strict = pattern_spans(text)
            more = _apart([Span(KINDS[label - 1], start, end) for label, start, end in labelled], strict)
            spans = [{**span._asdict(), "by_pattern": True} for span in strict] + [{**span._asdict(), "by_pattern": False} for span in more]
            found.append(sorted(spans, key=lambda span: (KINDS.index(span["kind"]), span["start"])))
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, SPAN_TYPE)], ["doc_id", "spans"])


def personal_data(documents: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row: the personal data in its whole text.

    A span has a kind, a start, an end (in characters, exclusive) and whether a strict
    pattern found it. The field's spans are left out where they overlap a pattern's.
    ``labelled`` are marked sentences to learn from, by default the library's. A null or
    empty text has no spans. Only ``doc_id`` and ``text`` are read.
    """
    field = train_field(labelled if labelled is not None else LABELLED_SPANS.read_text("utf-8").splitlines(), KINDS)
    return documents.select("doc_id", "text").mapInArrow(
        partial(_find, field=field), "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )

"""Detection of direct identifiers (PII): email and IP addresses, card and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


class Span(NamedTuple):
    """A range of text in code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    pattern: str
    is_valid: Callable[[str], bool]
    # If the pattern begins with a run of this character class, anchor it to the start of a run or
    # the end of the previous match. This finds the same matches, but in linear time.
    opening_run: str | None = None

    def matches(self, text: str) -> list[tuple[int, int]]:
        anchor = rf"(?:\G|(?<!{self.opening_run}))" if self.opening_run else ""
        candidates = regex.finditer(anchor + self.pattern, text)
        return [match.span() for match in candidates if self.is_valid(match[0])]


def _extract_digits(match: str) -> str:
    return regex.sub("[^0-9]", "", match)


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(match))]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


DETECTORS = {
    "email": Detector(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, "[A-Za-z0-9._%+-]"
    ),
    "ip": Detector(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip_address, "[0-9]"),
    "card": Detector(r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": Detector(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
}


def find_identifiers(texts: pa.Array) -> dict[int, list[Span]]:
    """Return identifier spans by row index, sorted by start offset and then ``DETECTORS`` order.

    Rows without matches are omitted. Matches of one kind are leftmost and non-overlapping. A match
    that fails validation is dropped without rescanning its text.
    """
    spans_by_row: dict[int, list[Span]] = {}
    for kind, detector in DETECTORS.items():
        has_match = pc.match_substring_regex(texts, detector.pattern)
        for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)).tolist():
            for start, end in detector.matches(texts[row].as_py()):
                spans_by_row.setdefault(row, []).append(Span(kind, start, end))
    return {
        row: sorted(spans, key=lambda span: span.start)
        for row, spans in spans_by_row.items()
    }


def normalise_identifier(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` form of the identifier at ``span``."""
    raw = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw) if span.kind in ('card', 'phone') else raw.lower()}"

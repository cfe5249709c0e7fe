"""PII candidate generation and the labeling functions that vote on the candidates.

Each entity type has a regex that generates candidate spans. For the four base types, a span that passes validation
is PII by definition. The other patterns are permissive, and their candidates are decided by the labelers' votes.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm.characters import lengths_to_offsets

_CONTEXT_CHARACTERS = 48
_WORD = re.compile(r"[^\W\d_]+")

# Gazetteers.
_MAIL_DOMAINS = "com org net edu gov io uk de fr es th"
_CARD_ISSUER_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
_CALLING_CODES = "+1 +33 +34 +44 +49 +66 +81 +86 +91"
_KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
_IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE"
_STREET_TYPES = "street st avenue ave road rd boulevard blvd lane drive"
_GIVEN_NAMES = """alice ana andrew anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma
    hans james jane javier jean jennifer john jose joseph juan julia karen klaus laura linda lukas manuel maria marie
    mary matthew michael michel mohammed nathalie olivia patricia paul peter petra pierre richard robert sabine sarah
    somchai sophie stefan susan thomas wei william"""
_PUBLIC_ENTITY_WORDS = frozenset(
    """airport bank city college commons company foundation general hospital hotel institute island license museum
    national policy public river school software states the united university""".split()
)
# Context words indicating that the following number or code is not PII.
_IMPERSONAL_CUES = frozenset(
    "build checksum commit digest hash invoice isbn md order serial sha sku version".split()
)


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of PII.

    ``hint`` is an RE2 prefilter that must match every line that contains a candidate. The candidate span is the
    last matched group of ``pattern``, or the whole match if no group matched.
    """

    name: str
    hint: str
    pattern: str
    base: bool = False
    strict: str = "(?!)"
    check: Callable[[str], bool] | None = None
    prefixes: str = ""
    words: str = ""
    cues: str = ""


class Candidate(NamedTuple):
    """A candidate span, with code point offsets into its text and lowercased context words from the same line."""

    kind: EntityType
    start: int
    end: int
    text: str
    before: tuple[str, ...]
    after: tuple[str, ...]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(text: str) -> bool:
    normalized = text.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
        == 1
    )


def _is_thai_id(text: str) -> bool:
    *digits, check_digit = map(int, _extract_digits(text))
    return (
        11 - sum(digit * (13 - position) for position, digit in enumerate(digits)) % 11
    ) % 10 == check_digit


_MAIL_CUES = "contact email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

# The email and ip patterns also consume incomplete matches, which their checks then reject. This finds the same
# spans as requiring the full format, but avoids rescanning a long run from each of its characters.
ENTITY_TYPES = (
    EntityType(
        "email",
        hint="@",
        pattern=r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        base=True,
        strict=r".+\.[A-Za-z]{2,}",
        check=lambda text: "@" in text,
        words=_MAIL_DOMAINS,
        cues=_MAIL_CUES,
    ),
    EntityType(
        "ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        pattern=r"[0-9]++(?:(?:\.[0-9]++){3})?",
        base=True,
        strict=r"[1-9][0-9]*(?:\.(?:0|[1-9][0-9]*)){3}",
        check=_is_ipv4_address,
        cues="address client from host ip server",
    ),
    EntityType(
        "card",
        hint=r"(?:[0-9][ -]?){15}[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        base=True,
        strict=r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        check=_is_card,
        prefixes=_CARD_ISSUER_PREFIXES,
        cues="card carte credit debit karte mastercard tarjeta visa",
    ),
    EntityType(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        base=True,
        strict=r"\+[1-9][0-9]{0,2}(?: \([0-9]+\))?(?:[ .-]?[0-9])+",
        check=lambda text: 8 <= len(_extract_digits(text)) <= 15,
        prefixes=_CALLING_CODES,
        cues=_PHONE_CUES,
    ),
    EntityType(
        "spelled_email",
        hint=r"[\[(]at[\])]| AT ",
        pattern=r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| AT )[\w-]++(?:(?: ?[\[(]dot[\])] ?| DOT |\.)[\w-]++)++",
        strict=r"\S+ ?[\[(]at[\])].*",
        words=_MAIL_DOMAINS,
        cues=_MAIL_CUES,
    ),
    EntityType(
        "iban",
        hint=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        check=_is_iban,
        prefixes=_IBAN_COUNTRIES,
        cues="account compte cuenta iban konto",
    ),
    EntityType(
        "national_id",
        hint=r"[0-9](?:-?[0-9]){12}",
        pattern=r"(?<![\w.-])[1-8](?:[0-9]{12}|-[0-9]{4}-[0-9]{5}-[0-9]{2}-[0-9])(?![\w-])",
        strict=r".-.+",
        check=_is_thai_id,
        cues="citizen id identity national",
    ),
    EntityType(
        "social_security",
        hint=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        strict=r"(?!000|666|9)...-(?!00)..-(?!0000)....",
        cues="security social ssn",
    ),
    EntityType(
        "local_phone",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])",
        strict=r"\([0-9]+\).+|[2-9][0-9]{2}-[2-9][0-9]{2}-[0-9]{4}",
        cues=_PHONE_CUES,
    ),
    EntityType(
        "credential",
        hint=r"[A-Za-z][_-]?[0-9]|[0-9][_-]?[A-Za-z]|[A-Z]{20}|(?i:pass(?:wor)?d|secret|token|key)[\x22']? ?[:=]",
        pattern=r"(?i:pass(?:wor)?d|secret|token|api_?key)(?:[\x22']? ?= ?[\x22']?|[\x22']?: ?[\x22'])"
        r"([\w!#$%&*+/@^~-]{6,})|(?<![\w-])(?:(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]{16,}|A[KS]IA[A-Z]{16}\b)",
        strict=r"A[KS]IA[A-Z0-9]{16}|AIza[\w-]{35}|gh[op]_\w{36}|(?:sk|xox[bp])[_-][\w-]{20,}",
        prefixes=_KEY_PREFIXES,
        cues="apikey bearer key passwd password secret token",
    ),
    EntityType(
        "address",
        hint=r"[0-9] [A-Z][a-z]+ [A-Z]",
        pattern=r"\b[0-9]{1,5}(?: [A-Z][a-z]++){2,4}",
        words=_STREET_TYPES,
        cues="address live lives residing",
    ),
    EntityType(
        "name",
        hint=r"[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]",
        pattern=r"\b(?=([A-ZÀ-Þ][a-zß-ÿ]++ [A-ZÀ-Þ][a-zß-ÿ]++)\b)",
        words=_GIVEN_NAMES,
        cues="dear dr frau herr mme mr mrs ms name patient señor señora signed",
    ),
)


def strict_pattern(span: Candidate) -> int:
    """Regex labeler: vote positive if the span matches the standard format of its entity type."""
    return int(bool(re.fullmatch(span.kind.strict, span.text)))


def checksum(span: Candidate) -> int:
    """Regex labeler: vote positive or negative based on the entity type's checksum or range check, if it has one."""
    return 0 if span.kind.check is None else 1 if span.kind.check(span.text) else -1


def placeholder(span: Candidate) -> int:
    """Regex labeler: vote negative on placeholder values typical of forms and documentation."""
    return -bool(
        re.search(r"(\w)(?:[ .-]?\1){5}|changeme|your[_-]", span.text, re.IGNORECASE)
    )


def gazetteer(span: Candidate) -> int:
    """Gazetteer labeler: vote positive if the span has a known prefix or contains a known word."""
    has_known_word = not set(_WORD.findall(span.text.lower())).isdisjoint(
        span.kind.words.split()
    )
    return int(
        has_known_word or span.text.startswith(tuple(span.kind.prefixes.split()))
    )


def public_thing(span: Candidate) -> int:
    """Gazetteer labeler: vote negative on names of places, organizations and documents."""
    return -(not _PUBLIC_ENTITY_WORDS.isdisjoint(span.text.lower().split()))


def personal_context(span: Candidate) -> int:
    """Context labeler: vote positive if the preceding words include a cue for the span's entity type."""
    return int(not set(span.before).isdisjoint(span.kind.cues.split()))


def impersonal_context(span: Candidate) -> int:
    """Context labeler: vote negative if the preceding words indicate a version, hash or similar identifier."""
    return -(not _IMPERSONAL_CUES.isdisjoint(span.before[-2:]))


# Each labeler returns 1 for PII, -1 for not PII, or 0 to abstain.
LABELERS = (
    strict_pattern,
    checksum,
    placeholder,
    gazetteer,
    public_thing,
    personal_context,
    impersonal_context,
)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield ``(row index, candidate)`` for every candidate span in the texts.

    No pattern matches across lines, so only the lines that pass the ``hint`` prefilter are searched.
    """
    lines_by_row = pc.split_pattern(texts, "\n")
    lines = lines_by_row.flatten()
    rows = lines_by_row.value_parent_indices().to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_offsets = (
        line_offsets[:-1] - line_offsets[lines_by_row.offsets.to_numpy()[rows]]
    )
    matched_indices = _matching_line_indices(
        lines, "|".join(entity_type.hint for entity_type in ENTITY_TYPES)
    )
    lines = lines.take(matched_indices)
    rows = rows[matched_indices].tolist()
    line_offsets = line_offsets[matched_indices].tolist()
    for entity_type in ENTITY_TYPES:
        for index in _matching_line_indices(lines, entity_type.hint):
            for span in _find_line_candidates(
                entity_type, lines[index].as_py(), line_offsets[index]
            ):
                yield rows[index], span


def _matching_line_indices(lines: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    )


def _find_line_candidates(
    entity_type: EntityType, line: str, line_offset: int
) -> Iterator[Candidate]:
    for match in re.finditer(entity_type.pattern, line):
        start, end = match.span(match.lastindex or 0)
        if not entity_type.base or entity_type.check(match[0]):
            before = _WORD.findall(
                line[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
            )[-3:]
            after = _WORD.findall(line[end : end + _CONTEXT_CHARACTERS].lower())[:2]
            yield Candidate(
                entity_type,
                line_offset + start,
                line_offset + end,
                line[start:end],
                tuple(before),
                tuple(after),
            )

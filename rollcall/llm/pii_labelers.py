"""PII candidate patterns and the labeling functions that vote on their matches.

Patterns use possessive quantifiers and only match from the start of a character run. They match the same text as
their backtracking equivalents, but in linear time and without recursion, which avoids slow matching and stack
overflows on long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.expressions import let_bind, total


def _regex_alternation(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


# Gazetteers: common English, French, German and Spanish names, and public code lists.
_GIVEN_NAMES = _regex_alternation(
    "Alice Ana Andreas Anna Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma Hans "
    "James Jane Javier Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda Louis Lucía Luis Maria Marie "
    "Mary María Michael Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas William"
)
_SURNAMES = _regex_alternation(
    "Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernández Fischer Garcia García González Johnson Jones "
    "Kim Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Petit Rodríguez Schmidt Schneider "
    "Smith Sánchez Taylor Wagner Wang Weber Williams Wilson"
)
_NAME_STOPWORDS = _regex_alternation(
    "Avenue Bank City Company Corporation Das Der Die El General Inc La Le Les License Los New Public Road Software "
    "States Street The This United University"
)
_STREET_TYPES = _regex_alternation(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_TOP_LEVEL_DOMAINS = _regex_alternation(
    "at au be ca ch cn com de edu es eu fr gov in io it jp kr mx net nl org uk us"
)
_IBAN_COUNTRIES = _regex_alternation(
    "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
)
_CARD_ISSUERS = "^" + _regex_alternation("2[2-7] 3[04-8] 4 5[1-5] 6[025]")
_CALLING_CODES = r"^\+" + _regex_alternation(
    "1 2[07] 3[0-469] 4[013-9] 5[1-8] 6[0-6] 7 8[1246] 9[0-58]"
)

# Context keywords that typically precede each PII kind or a non-PII number.
_EMAIL_CUES = "contact correo courriel e-mail email mail write"
_IP_ADDRESS_CUES = "address client host ip login"
_CARD_CUES = "amex card carte karte mastercard tarjeta visa"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_HONORIFICS = "Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora"
_NON_PII_CUES = (
    "build invoice isbn order part release serial sku ticket tracking version"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (i % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        checksum = total(F.transform(F.split(F.reverse(digits), ""), luhn_term))
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let_bind(_extract_digits(value), is_valid_number)


def _is_iban(value: Column) -> Column:
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class PiiKind(NamedTuple):
    """A PII kind's candidate pattern and its configuration for each labeler family.

    ``needs`` is a character that every match contains, with ``0`` meaning any digit. ``check`` validates the format
    or checksum, ``gazetteer`` matches known values, and ``cues`` are keywords that typically precede a match.
    ``ambiguous`` marks patterns whose matches are usually false positives.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    check: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    ambiguous: bool = False


# Matches that pass validation are always treated as PII, regardless of labeler votes.
DETERMINISTIC_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        _EMAIL_CUES,
        lambda value: value.contains("@"),
        rf"(?i)\.{_TOP_LEVEL_DOMAINS}$",
    ),
    PiiKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "0", _IP_ADDRESS_CUES, _is_ip),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "0",
        _CARD_CUES,
        _is_card,
        _CARD_ISSUERS + ".{11}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        _PHONE_CUES,
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        _CALLING_CODES,
    ),
)

# Matches are treated as PII only if the classifier accepts them.
PROBABILISTIC_KINDS = (
    PiiKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?\[at\] ?[\w-]++(?:(?: ?\[dot\] ?|\.)[\w-]++)++",
        "[",
        _EMAIL_CUES,
        _regex_matcher("[A-Za-z]{2}$"),
        rf"(?i)\W{_TOP_LEVEL_DOMAINS}$",
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        ":",
        _IP_ADDRESS_CUES,
        _regex_matcher(r"^(?:\w+:){7}\w+$|^(?:\w+:)+(?::\w+)+$"),
        "(?i)^(?:[23]...|f[cde]..):",
    ),
    PiiKind(
        "grouped_card",
        r"(?<![\w-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w-])",
        "0",
        _CARD_CUES,
        _is_card,
        _CARD_ISSUERS,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+-])(?:\+1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        "0",
        _PHONE_CUES,
        _regex_matcher(r"[2-9][0-9]{2}\D+[2-9][0-9]{2}\D[0-9]{4}$"),
        _CALLING_CODES,
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "0",
        "security ssn taxpayer",
        _regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        "0",
        "account compte cuenta iban konto",
        _is_iban,
        f"^{_IBAN_COUNTRIES}",
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w-])",
        "0",
        "birth birthday born dob geboren nacimiento naissance",
        ambiguous=True,
    ),
    PiiKind(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
        "0",
        "address lives living resides ship",
        gazetteer=rf" {_STREET_TYPES}\b",
        ambiguous=True,
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
        " ",
        f"dear name signed {_HONORIFICS}",
        gazetteer=f"^{_GIVEN_NAMES} ",
        ambiguous=True,
    ),
)

KINDS = DETERMINISTIC_KINDS + PROBABILISTIC_KINDS


def _dispatch_by_kind(
    span: Column, build_expr: Callable[[PiiKind], Column | None]
) -> Column:
    kind_exprs = ((kind.name, build_expr(kind)) for kind in KINDS)
    return F.coalesce(
        *(
            F.when(span["kind"] == name, expr)
            for name, expr in kind_exprs
            if expr is not None
        )
    )


def _is_preceded_by(span: Column, words: str) -> Column:
    """Check whether any of ``words`` precedes the span, with at most two words in between."""
    return span["before"].rlike(
        rf"(?iU)\b{_regex_alternation(words)}\W+(?:\w+[ :]+){{0,2}}$"
    )


def passes_check(span: Column) -> Column:
    """Check a candidate's format and checksum. Return null if its kind has no validator."""
    return _dispatch_by_kind(
        span, lambda kind: kind.check(span["value"]) if kind.check else None
    )


def _is_in_gazetteer(span: Column) -> Column:
    return _dispatch_by_kind(
        span,
        lambda kind: (
            span["value"].rlike(kind.gazetteer) if kind.gazetteer else F.lit(False)
        ),
    )


def _has_context_cue(span: Column) -> Column:
    return _dispatch_by_kind(span, lambda kind: _is_preceded_by(span, kind.cues))


def _lacks_evidence(span: Column) -> Column:
    def lacks_evidence_for_kind(kind: PiiKind) -> Column | None:
        if not kind.ambiguous:
            return None
        lacks_cue = ~_is_preceded_by(span, kind.cues)
        return (
            lacks_cue & ~span["value"].rlike(kind.gazetteer)
            if kind.gazetteer
            else lacks_cue
        )

    return _dispatch_by_kind(span, lacks_evidence_for_kind)


def _is_placeholder(span: Column) -> Column:
    has_dummy_digits = _extract_digits(span["value"]).rlike(
        r"^(.)\1{5,}+$|^0?123456789"
    )
    return has_dummy_digits | span["value"].rlike(r"^(\p{L}++) \1$")


def _name_span_matcher(
    pattern: str, field: str = "value"
) -> Callable[[Column], Column]:
    return lambda span: (span["kind"] == "name") & span[field].rlike(pattern)


class Labeler(NamedTuple):
    """A labeling function that votes ``if_true`` or ``if_false`` based on the result of ``test``.

    Votes are 1 (PII), -1 (not PII) or 0 (abstain). A null test result also abstains.
    """

    name: str
    family: str
    test: Callable[[Column], Column]
    if_true: int
    if_false: int = 0

    def vote(self, span: Column) -> Column:
        return F.zeroifnull(
            F.get(F.lit([self.if_false, self.if_true]), self.test(span).cast("int"))
        )


LABELERS = (
    Labeler("format", "regex", passes_check, 1, -1),
    Labeler("filler", "regex", _is_placeholder, -1),
    Labeler("listed", "gazetteer", _is_in_gazetteer, 1),
    Labeler("surname", "gazetteer", _name_span_matcher(f" {_SURNAMES}$"), 1),
    Labeler(
        "common_word",
        "gazetteer",
        _name_span_matcher(f"(?:^| ){_NAME_STOPWORDS}(?: |$)"),
        -1,
    ),
    Labeler("cue", "context", _has_context_cue, 1),
    Labeler(
        "honorific",
        "context",
        _name_span_matcher(rf"\b{_regex_alternation(_HONORIFICS)}\.? $", "before"),
        1,
    ),
    Labeler(
        "impersonal_cue",
        "context",
        lambda span: _is_preceded_by(span, _NON_PII_CUES),
        -1,
    ),
    Labeler("bare", "context", _lacks_evidence, -1),
)

# Classifier features in addition to the kind and votes, defined as (span field, regex) pairs.
TRAITS = {
    "long": ("value", "^.{14}"),
    "grouped": ("value", "[0-9][ .)-]+[0-9]"),
    "after_label": ("before", r"[:=] *\z"),
    "starts_sentence": ("before", r"(?:^|[.!?] |\n)\z"),
    "ends_clause": ("after", r"^(?:\z|[.,;\n])"),
}

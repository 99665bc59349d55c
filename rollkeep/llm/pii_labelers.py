"""PII candidate patterns and the labeling functions that vote on each candidate span.

A candidate is a struct of its ``kind``, its ``value``, and a short context window ``before`` and ``after`` it.
All quantifiers in the patterns are possessive or bounded, and match only from the start of a character run,
so that Java matches them in linear time and without deep recursion on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from rollkeep.functions.values import any_of
from rollkeep.llm.label_model import vote
from rollkeep.llm.text import let


def _one_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Common given names and surnames of English, German, French and Spanish speakers.
_GIVEN_NAMES = _one_of(
    "Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elizabeth Emma "
    "Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Luis "
    "Manuel Maria María Marie Mary Michael Michel Monika Nicolas Patricia Paul Peter Pierre Richard Robert "
    "Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
_SURNAMES = _one_of(
    "Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García Gómez González Hoffmann "
    "Johnson Jones Laurent Lefebvre López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez "
    "Schmidt Schneider Smith Taylor Thompson Wagner Weber Williams Wilson"
)
# Capitalised words that precede a name without being part of it, and words that indicate a non-person entity.
_LEAD_WORDS = _one_of(
    "Ask Call Cher Contact Dear Doctor Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Señor Señora"
)
_IMPERSONAL_WORDS = _one_of(
    "Airport Avenue Bank City College Company Corporation County Foundation General Hospital Inc Institute Lake "
    "License Ltd National New North Park Public River Road Saint San School South Street The United University"
)
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_MAIL_PROVIDERS = _one_of(
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
)
_SHARED_MAILBOXES = _one_of(
    "abuse admin info no-reply noreply postmaster sales support webmaster"
)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def add_digit(total: Column, digit: Column) -> Column:
        return total + when(digit > 9, digit - 9).otherwise(digit)

    def passes_luhn(digits: Column) -> Column:
        reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
        doubled = transform(
            reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
        )
        return length(digits).between(12, 19) & (
            aggregate(doubled, lit(0), add_digit) % 10 == 0
        )

    return let(_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(9, 15)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class PiiType:
    """A PII type whose candidates are leftmost, non-overlapping ``pattern`` matches of at least ``min_length`` characters.

    ``clue`` is a cheap prefilter pattern: texts that don't match it are skipped. ``proof`` is an optional
    validator: a candidate that passes it is classified as PII regardless of the labelers' votes.
    """

    name: str
    pattern: str
    clue: str = "[0-9]"
    min_length: int = 1
    proof: Callable[[Column], Column] | None = None


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        proof=lambda value: lit(True),
    ),
    PiiType("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", proof=_is_ip),
    PiiType("card", r"[0-9](?:[ -]?[0-9])++", min_length=12, proof=_is_card),
    PiiType("phone", r"\+[0-9][ ().0-9-]+[0-9]", min_length=8, proof=_is_phone),
    PiiType(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    ),
    PiiType("national_id", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    PiiType(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_LEAD_WORDS} ){_CAPITALISED}(?: {_CAPITALISED}){{1,3}}",
        clue=" ",
    ),
)


def is_validated_pii(span: Column) -> Column:
    return any_of(
        (span["kind"] == kind.name) & kind.proof(span["value"])
        for kind in PII_TYPES
        if kind.proof
    )


def _matches(span: Column, field: str, **patterns: str) -> Column:
    """Return whether the span's ``field`` matches the pattern given for its kind."""
    return any_of(
        (span["kind"] == kind) & span[field].rlike(pattern)
        for kind, pattern in patterns.items()
    )


def _preceding_words_pattern(words: str) -> str:
    """Build a regex that matches text with any of ``words`` among its last three words."""
    return rf"(?iU)(?<![^\W_]){_one_of(words)}(?:[\W_]+[^\W_]+){{0,2}}\W*\z"


def _well_formed(span: Column) -> Column:
    has_validator = span["kind"].isin([kind.name for kind in PII_TYPES if kind.proof])
    is_typical = _matches(span, "value", local_phone=r"^\([2-9]", national_id="^[0-8]")
    is_invalid = _matches(
        span, "value", local_phone=r"^\(?[01]", national_id="^(?:000|666|9)|-00-|0000$"
    )
    return vote(
        yes=span["proven"] | is_typical, no=has_validator & ~span["proven"] | is_invalid
    )


def _label_placeholder(span: Column) -> Column:
    repeated_digit = r"^\D*+(\d)(?:\D|\1)*+$"
    patterns = dict.fromkeys(
        ("ip", "card", "phone", "local_phone", "national_id"), repeated_digit
    )
    return vote(
        no=_matches(
            span,
            "value",
            **patterns,
            secret=r"(?i)example|(.)\1{7}",
            name=r"(?<!\S)(\S++) \1(?!\S)",
        )
    )


def _label_known_prefix(span: Column) -> Column:
    # Card issuer prefixes, country calling codes and API key prefixes.
    prefixes = {
        "card": "^(?:4|5[1-5]|3[47]|6011)",
        "phone": r"^\+(?:1|3[34]|4[49]|52)",
        "secret": "^(?:AKIA|gh[pos]_|sk[-_]|xox)",
    }
    return vote(yes=_matches(span, "value", name=f"^{_GIVEN_NAMES} ", **prefixes))


def _label_known_suffix(span: Column) -> Column:
    return vote(
        yes=_matches(
            span, "value", name=f" {_SURNAMES}$", email=rf"(?i)@{_MAIL_PROVIDERS}\."
        )
    )


def _label_known_impersonal(span: Column) -> Column:
    patterns = {
        "name": rf"(?<!\S){_IMPERSONAL_WORDS}(?!\S)",
        "email": f"(?i)^{_SHARED_MAILBOXES}@",
        "ip": r"^(?:0|10|127|192\.168|255)\.",
        "local_phone": r"^\(?8(?:00|33|44|55|66|77|88)",
    }
    return vote(no=_matches(span, "value", **patterns))


def _label_positive_context(span: Column) -> Column:
    phone_pattern = _preceding_words_pattern(
        "call cell fax mobile phone tel telefon teléfono téléphone"
    )
    patterns = {
        "email": _preceding_words_pattern("contact correo courriel email mail write"),
        "ip": _preceding_words_pattern("address client host ip"),
        "card": _preceding_words_pattern(
            "amex card carte karte mastercard tarjeta visa"
        ),
        "phone": phone_pattern,
        "local_phone": phone_pattern,
        "national_id": _preceding_words_pattern("security ssn taxpayer"),
        "secret": _preceding_words_pattern(
            "apikey bearer key passwd password secret token"
        ),
        "name": r"(?:\b(?:Mrs?|Ms|Dr|Herr|Frau|Madame|Monsieur|Señora?|Dear)\.?|(?i:\bname(?: is|:))) \z",
    }
    return vote(yes=_matches(span, "before", **patterns))


def _label_negative_context(span: Column) -> Column:
    non_pii_pattern = _preceding_words_pattern(
        "build checksum commit digest hash invoice isbn md5 order serial sha1 sha256 version"
    )
    return vote(no=(span["kind"] != "name") & span["before"].rlike(non_pii_pattern))


def _label_person_context(span: Column) -> Column:
    return vote(
        yes=_matches(
            span,
            "after",
            name=r"^,? (?:said|says|wrote|was born|lives|aged|sagte|a dit|dijo)\b",
        )
    )


LABELERS: Mapping[str, Callable[[Column], Column]] = {
    "regex: well formed": _well_formed,
    "regex: placeholder": _label_placeholder,
    "gazetteer: listed start": _label_known_prefix,
    "gazetteer: listed end": _label_known_suffix,
    "gazetteer: impersonal": _label_known_impersonal,
    "context: announced": _label_positive_context,
    "context: announced otherwise": _label_negative_context,
    "context: acts as a person": _label_person_context,
}

"""PII candidate patterns and the labeling functions that vote on each candidate.

A candidate is a struct of ``kind``, ``value`` and ``before`` (the lowercased preceding text).
All patterns run in linear time and without recursion, regardless of match length.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from meterspark.llm.expressions import let


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Common given names, surnames and titles in English, German, French and Spanish.
GIVEN_NAME_PATTERN = _regex_alternation("""
Alice Andrew Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma François Hans James
Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucas
Maria María Marie Mary Matthew Michael Olivia Patricia Paul Peter Pierre Richard Robert Sarah
Sophie Stefan Susan Thomas Ursula William
""")
SURNAME_PATTERN = _regex_alternation("""
Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer García Garcia González Johnson
Jones López Martin Martínez Meyer Miller Moore Moreau Müller Rodríguez Sánchez Schmidt Schneider
Smith Taylor Wagner Weber Williams Wilson
""")
TITLE_PATTERN = _regex_alternation(
    "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora"
)
# Suffixes of street names, and of organisation and place names.
STREET_PATTERN = _regex_alternation(
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Street Way"
)
INSTITUTION_PATTERN = _regex_alternation(
    "Airport Bank Bridge College Company Hotel Inc Ltd Museum Park University"
)
# Access key prefixes of well-known services, and number prefixes of the major card networks.
KEY_PREFIX_PATTERN = _regex_alternation(
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)
CARD_PREFIX_PATTERN = _regex_alternation("2[2-7] 3[47] 4 5[1-5] 6011 65")

# Latin-1 uppercase letters, enumerated so that the regex engine can use a fast table lookup.
_UPPERCASE_LETTERS = "".join(filter(str.isupper, map(chr, range(256))))
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_ALONE = r"(?<![0-9A-Za-z])"
_ENDED = r"(?![0-9A-Za-z])"

# Kinds whose well-formed matches are always PII, regardless of the labeler votes.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Kinds whose matches are accepted or rejected by the classifier.
LEARNED_PATTERNS = {
    "account": rf"(?=[0-9]){_ALONE}(?:[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}|[0-9]{{8,19}}+){_ENDED}",
    "local_phone": (
        rf"(?=[0-9(+]){_ALONE}(?:\+[0-9]{{1,3}} )?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])"
        rf"[0-9]{{3}}[ .-][0-9]{{4}}{_ENDED}"
    ),
    "national_id": rf"(?=[0-9]){_ALONE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_ENDED}",
    "iban": (
        rf"(?=[A-Z]){_ALONE}[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{3,7}}"
        rf"(?: ?[0-9]{{1,3}})?{_ENDED}"
    ),
    "birth_date": rf"(?=[0-9]){_ALONE}[0-9]{{1,4}}+[./-][0-9]{{1,2}}+[./-][0-9]{{2,4}}+{_ENDED}",
    "address": rf"(?=[0-9]){_ALONE}[0-9]{{1,5}}+(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} {STREET_PATTERN}{_ENDED}",
    "secret": r"(?<![\w-])[\w-]{20,}+",
    "name": (
        rf"(?=[{_UPPERCASE_LETTERS}])(?<!\p{{L}})(?:{TITLE_PATTERN}\.?(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}"
        rf"|{GIVEN_NAME_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}"
        rf"|{_CAPITALISED_WORD_PATTERN} (?=\p{{Lu}})(?!(?:{GIVEN_NAME_PATTERN}|{TITLE_PATTERN}\.?) \p{{Lu}}){_CAPITALISED_WORD_PATTERN})"
    ),
}
PATTERNS = BASE_PATTERNS | LEARNED_PATTERNS
PII_KINDS = list(PATTERNS)

# Per kind: the format of real values, their prefixes and suffixes, and the preceding cue words.
FORMAT_PATTERNS = {
    "account": r"^(?:[0-9][ -]?){15,16}$",
    "local_phone": r"[(+]|^[0-9]{3}([.-])[0-9]{3}\1",
    "national_id": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    "iban": r"(?:[0-9] ?){10}",
    "secret": r"^(?=\w{32})(?:[A-Za-z_]*+[0-9]++[A-Za-z]){3}",
}
PREFIX_PATTERNS = {
    "card": f"^{CARD_PREFIX_PATTERN}.{{12}}",
    "account": f"^{CARD_PREFIX_PATTERN}.{{12}}",
    "secret": f"^{KEY_PREFIX_PATTERN}",
    "name": f"(?:^| ){GIVEN_NAME_PATTERN} ",
}
SUFFIX_PATTERNS = {
    "email": r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
    "address": f" {STREET_PATTERN}$",
    "name": f" {SURNAME_PATTERN}$",
}
PLACE_NAME_PATTERNS = {"name": f" (?:{INSTITUTION_PATTERN}|{STREET_PATTERN})$"}
_FINANCIAL_CUES = "account acct amex bank card iban konto mastercard visa"
_PHONE_CUES = "call cell fax mobile phone tel telefon téléphone teléfono"
CONTEXT_CUES = {
    "email": "contact email mail write",
    "ip": "address client host ip",
    "card": _FINANCIAL_CUES,
    "phone": _PHONE_CUES,
    "account": f"{_FINANCIAL_CUES} passport",
    "local_phone": _PHONE_CUES,
    "national_id": "security ssn",
    "iban": _FINANCIAL_CUES,
    "birth_date": "birth birthday born dob geboren",
    "address": "address lives",
    "secret": "apikey bearer key password secret token",
    "name": "dear name named sincerely",
}
# Cue words that precede a non-PII number or code.
NON_PII_CUES = (
    "build checksum commit doi invoice isbn md5 order sha1 sha256 sku tracking version"
)


def is_well_formed(span: Column) -> Column:
    """Return whether a candidate passes validation for its base kind; false for other kinds."""
    digits = regexp_replace(span.value, "[^0-9]", "")
    valid_octets = forall(
        split(span.value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        when(span.kind == "email", True)
        .when(span.kind == "ip", valid_octets)
        .when(span.kind == "card", let(digits, _is_card_number))
        .when(span.kind == "phone", length(digits).between(9, 15))
        .otherwise(False)
    )


def _is_card_number(digits: Column) -> Column:
    """Return whether the string has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    always_false = lit(False)
    vote = when(always_false if against is None else against, -1)
    return vote.when(always_false if in_favour is None else in_favour, 1).otherwise(0)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    matches = [
        when(span.kind == kind, span[field].rlike(regex))
        for kind, regex in patterns.items()
    ]
    return coalesce(*matches, lit(False))


def _build_cue_pattern(cues: str) -> str:
    """Build a regex that matches text ending in a cue word followed by at most two more words."""
    return rf"(?<!\p{{L}}){_regex_alternation(cues)}(?:[^\p{{L}}\n]+\p{{L}}+){{0,2}}\P{{L}}*\z"


def _has_preceding_cue(span: Column) -> Column:
    has_title = (span.kind == "name") & span.value.rlike(rf"^{TITLE_PATTERN}\.? ")
    return has_title | _matches_kind_pattern(
        span,
        "before",
        {kind: _build_cue_pattern(cues) for kind, cues in CONTEXT_CUES.items()},
    )


# Each labeling function votes 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_check": lambda s: _vote(s.is_base, ~s.is_base & s.kind.isin(*BASE_PATTERNS)),
    "regex_layout": lambda s: _vote(_matches_kind_pattern(s, "value", FORMAT_PATTERNS)),
    "regex_dummy": lambda s: _vote(against=s.value.rlike(r"^([0-9xX])(?:\1|[ .-])++$")),
    "gazetteer_start": lambda s: _vote(
        _matches_kind_pattern(s, "value", PREFIX_PATTERNS)
    ),
    "gazetteer_end": lambda s: _vote(
        _matches_kind_pattern(s, "value", SUFFIX_PATTERNS),
        _matches_kind_pattern(s, "value", PLACE_NAME_PATTERNS),
    ),
    "context_cue": lambda s: _vote(_has_preceding_cue(s)),
    "context_harmless": lambda s: _vote(
        against=s.before.rlike(_build_cue_pattern(NON_PII_CUES))
    ),
}

# Additional features that do not vote; the classifier learns their weights.
SHAPE_FEATURES: dict[str, Callable[[Column], Column]] = {
    "is_long": lambda span: length(span.value) >= 16,
    "is_grouped": lambda span: span.value.rlike("[ .-]"),
    "is_assigned": lambda span: span.before.rlike(r"""[:=]\s*["']?\z"""),
}

"""Regex patterns for detecting PII and secrets in text."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
)

from driftmap.llm.people import (
    ALL_GIVEN_NAMES,
    UNSPACED_SCRIPTS,
    WORD_END,
    WORD_START,
    build_name_pattern,
)

# Password labels always indicate a secret, whereas token labels can also be ordinary words.
PASSWORD_LABELS = r"pass(?:word|wd|phrase)|pwd|(?:api|access|secret|private)[ _-]?key"
TOKEN_LABELS = "token|secret"

# After a reference word, a 16-digit number is a card number only if its check digit is valid.
# After a version word, a dotted quad is not an IP address.
REFERENCE_WORDS = "order|invoice|tracking|serial|ticket|reference|transaction"
VERSION_WORDS = "version|release|build|firmware|section"

# One- and two-digit country calling codes. All others have three digits.
SHORT_CALLING_CODES = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}


class EntityFormat(NamedTuple):
    """Regex patterns for one format of an entity type (``kind``).

    ``lead`` matches a prefix that is preserved, and ``value`` matches the text to replace.
    ``sequel`` is a lookahead that must follow the value but is not part of the mention.
    """

    kind: str
    lead: str
    value: str
    sequel: str = ""


_ALNUM = r"\p{L}\p{N}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_HEX_BYTE = r"\b[0-9A-Fa-f]{2}"
_SPACED_SCRIPT_CHAR = f"[{_ALNUM}&&[^{UNSPACED_SCRIPTS}]]"
_LOCAL_PART = f"(?:{_SPACED_SCRIPT_CHAR}[{_SPACED_SCRIPT_CHAR}._%+-]{{0,255}}+|[{UNSPACED_SCRIPTS}]++)"
_ASSIGNMENT = r"""["']?[ \t]*+(?::=|=>|:|=(?!=))[ \t]*+"""
_SECRET_LABEL = f"[A-Za-z]*?(?i:{PASSWORD_LABELS}|{TOKEN_LABELS}){_ASSIGNMENT}"
_NOT_PLACEHOLDER = r"(?!(?i:null|none|true|false)\b|[$%]?\{|<\w+>|[A-Za-z_.]++[(\[])"
_UNQUOTED_VALUE = rf"(?=[^\s{_ALNUM}]*+[{_ALNUM}])\S*[^\s.,;]"
_QUOTED_VALUE = rf'(?=[^"\n{_ALNUM}]*+[{_ALNUM}])(?:[^"\\\n]++|\\.)++'
_CALLING_CODE = rf"\+(?>{SHORT_CALLING_CODES}|\d{{3}})[ .-]?(?:\(0\) ?)?"
_CARD_NUMBER = (
    r"(?<!\d\.)(?:\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
)
_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Order matters: the first matching format is used.
ENTITY_FORMATS = (
    EntityFormat(
        "email",
        "",
        rf"{_LOCAL_PART}@(?:[{_ALNUM}-]++\.){{1,16}}(?:[A-Za-z]{{2,}}+|\p{{L}}{{2,}}+)",
    ),
    *(
        EntityFormat(
            "secret", _SECRET_LABEL + quote, _QUOTED_VALUE.replace('"', quote), quote
        )
        for quote in "\"'"
    ),
    EntityFormat(
        "secret",
        f"[A-Za-z]*?(?i:{PASSWORD_LABELS}){_ASSIGNMENT}",
        _NOT_PLACEHOLDER + _UNQUOTED_VALUE,
    ),
    # An ordinary word after "token" or "secret" is not treated as a secret.
    EntityFormat(
        "secret",
        _SECRET_LABEL,
        rf"(?=\S{{16}}|(?=\S{{6}})[^\s\d]*+\d){_NOT_PLACEHOLDER}{_UNQUOTED_VALUE}",
    ),
    EntityFormat(
        "secret",
        r"(?:Bearer |AKIA|gh[oprsu]_|sk-(?=[A-Za-z_-]*+\d)|xox[abps]-)(?=[\w.-]{16})",
        r"_*+[^\W_][\w+/.-]*[\w+/-]",
    ),
    EntityFormat(
        "secret",
        r"[a-z][a-z\d+]++://[^\s:/@]*+:",
        rf"""(?=[^\s/@{_ALNUM}]*+[{_ALNUM}])[^\s/@"']++""",
        "@",
    ),
    EntityFormat("secret", "eyJ", r"[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    EntityFormat(
        "secret",
        r"BEGIN (?:[A-Z]+ )?PRIVATE KEY-----\s++",
        r"[A-Za-z\d+/=\s]{32,}+",
        "-----END",
    ),
    EntityFormat("iban", "", rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN})"),
    EntityFormat(
        "ipv4",
        "",
        rf"(?=\d)(?<!\d\.|(?i:{VERSION_WORDS}):? )(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    ),
    EntityFormat(
        "ipv6",
        "",
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})(?!:[0-9A-Fa-f])",
    ),
    # Six hyphen-separated digit pairs with no letters are more likely a timestamp than a MAC address.
    EntityFormat(
        "mac",
        "",
        rf"(?<!{_HEX_BYTE}[:-])(?![\d-]{{17}}){_HEX_BYTE}(?:[:-]{_HEX_BYTE}){{5}}(?![:-]{_HEX_BYTE})",
    ),
    EntityFormat(
        "reference",
        rf"(?i:{REFERENCE_WORDS})(?i: no| number| id)?[.:# ]{{1,3}}",
        _CARD_NUMBER,
    ),
    EntityFormat("card", "", _CARD_NUMBER),
    EntityFormat("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityFormat(
        "phone",
        f"(?:{_CALLING_CODE})?",
        r"\(\d{2,4}\) ?\d{3,4}[ .-]?\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}",
    ),
    EntityFormat("phone", _CALLING_CODE, r"\d(?:[ .-]?\d){6,11}"),
    EntityFormat(
        "phone",
        r"(?<!\d[ .-])0",
        r"[1-9](?:(?:[ .-]\d\d){4}|\d{1,3}[ /-]\d{3,4}[ -]?\d{3,4})(?![.-]\d)",
    ),
)

# Every entity has a digit or one of these symbols near its start, or begins with a known prefix. This
# lookahead rejects ordinary words early.
_PREFILTER_LOOKAHEAD = (
    r"(?=[^\s\d@:=+(]{0,255}+(?:\S|[ \t]++(?:[\d:=#]|(?i:key|no|number|id)\b))"
    r"|Bearer |BEGIN |AKIA|gh._|xox|eyJ|..-..-)"
)
_ANY_ENTITY_PATTERN = "|".join(
    f"(?:{fmt.lead})(?:{fmt.value})(?={fmt.sequel})" for fmt in ENTITY_FORMATS
)


def build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches any entity or any occurrence of the given name tokens."""
    entity_pattern = lit(
        f"{WORD_START}(?:{_PREFILTER_LOOKAHEAD}(?:{_ANY_ENTITY_PATTERN})"
    )
    return concat(
        concat_ws("|", entity_pattern, build_name_pattern(names)), lit(f"){WORD_END}")
    )


def classify_mention(mention: Column) -> Column:
    """Return a struct of the mention's ``kind`` and ``lead``. Mentions that match only in context are secrets."""

    def build_result(kind: str, prefix: Column) -> Column:
        return struct(lit(kind).alias("kind"), prefix.alias("lead"))

    def add_format_case(case_expr: Column, fmt: EntityFormat) -> Column:
        pattern = f"^({fmt.lead})(?:{fmt.value})$"
        return case_expr.when(
            mention.rlike(pattern),
            build_result(fmt.kind, regexp_extract(mention, pattern, 1)),
        )

    given_name_case = when(
        lower(mention).isin(ALL_GIVEN_NAMES), build_result("given_name", lit(""))
    )
    name_cases = given_name_case.when(
        mention.rlike(r"^(?!AKIA)[\p{L}'’]+$"), build_result("family_name", lit(""))
    )
    return reduce(add_format_case, ENTITY_FORMATS, name_cases).otherwise(
        build_result("secret", lit(""))
    )

"""Column expressions that generate surrogates preserving a value's kind, script, gender and format.

An entity's *identity* is its canonical value, without the formatting and case that vary between mentions.
Surrogates are generated per identity and then formatted to match each mention.
"""

from __future__ import annotations

import hmac
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    size,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from driftmap.functions.binding import let
from driftmap.llm.people import GIVEN_NAMES

# After this many collisions, assume the format has few unused values and relax it further on each retry.
EXACT_FORMAT_ATTEMPTS = 6

_NUMERIC_KINDS = ("card", "iban", "national_id", "phone")


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each regex character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": string.digits,
    r"\p{IsCyrillic}": _char_range("а", "я"),
    r"\p{IsGreek}": _char_range("α", "ρ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsArabic}": _char_range("ا", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("あ", "ん"),
    r"\p{IsKatakana}": _char_range("ア", "ン"),
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "安白成东方高和江金兰林明平青山天文新永月",
    r"[à-öø-ÿ]": "àáâäçèéêíñóôöúü",
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{L}": string.ascii_lowercase,
}
_HEX_ALPHABETS = {r"\d": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}

# Family name templates (consonants, vowels, gendered suffixes), keyed by a regex on the original name.
_FAMILY_NAME_TEMPLATES = {
    r"\p{IsCyrillic}[ая]$": ("бвгдзклмнрст", "аеиоу", ("нова", "лина", "рова")),
    r"\p{IsCyrillic}": ("бвгдзклмнрст", "аеиоу", ("нов", "лин", "ров")),
    r"\p{IsGreek}ς$": ("βγδκλμνπρτ", "αειο", ("λίδης", "νάκης", "τόπουλος")),
    r"\p{IsGreek}": ("βγδκλμνπρτ", "αειο", ("λίδου", "νάκη", "τοπούλου")),
    r"(?:[eo]v[aá]|ska|skaya)$": ("bdgklmnrstvz", "aeiou", ("nova", "rova", "lska")),
    r"(?:[eo]v|sk[iy])$": ("bdgklmnrstvz", "aeiou", ("nov", "rov", "lski")),
    r".": (
        "bdfghklmnprstvw",
        "aeiou",
        ("nson", "rton", "lden", "rez", "nier", "mann", "lli"),
    ),
}

# Equivalent templates, by gender, for given names that are not in the built-in list.
_GIVEN_NAME_TEMPLATES = {
    "female": {
        r"\p{IsCyrillic}": ("вдлмнрст", "аеио", ("лина", "рия", "нна")),
        r"\p{IsGreek}": ("δκλμνρτ", "αειο", ("λίνα", "ρία", "νίκη")),
        r".": ("dlmnrstv", "aeio", ("lina", "bella", "nette", "ria", "ssa")),
    },
    "male": {
        r"\p{IsCyrillic}": ("вдлмнрст", "аеио", ("слав", "мир", "дий")),
        r"\p{IsGreek}": ("δκλμνρτ", "αειο", ("λαος", "ριος", "νης")),
        r".": ("dlmnrstv", "aeio", ("bert", "nando", "mund", "fred", "rick")),
    },
}
_NAME_TEMPLATES_BY_KIND = {
    "family_name": _FAMILY_NAME_TEMPLATES,
    **{
        f"{gender}_name": templates
        for gender, templates in _GIVEN_NAME_TEMPLATES.items()
    },
}

_IPV6_GROUPS = 8


def canonicalize_entity(kind: Column, value: Column) -> Column:
    """Normalize a value to the identity shared by all mentions of the entity."""
    return (
        when(kind.isin(*_NUMERIC_KINDS), regexp_replace(value, r"[^A-Z\d]", ""))
        .when(kind == "secret", value)
        .when(kind == "mac", translate(lower(value), "-", ":"))
        .when(kind == "ipv6", _expand_ipv6(lower(value)))
        .otherwise(lower(value))
    )


def passes_luhn_check(value: Column) -> Column:
    """Return whether the digits of ``value`` pass the Luhn checksum used by payment cards."""
    return _luhn_sum(regexp_replace(value, r"\D", "")) % 10 == 0


def generate_surrogate(
    kind: Column, identity: Column, secret_key: str, attempt: int
) -> Column:
    """Generate a surrogate of the same kind, deterministic for a given key, identity and attempt."""
    derived_key = hmac.new(secret_key.encode(), b"surrogates", "sha256").hexdigest()
    extra_length = max(0, attempt - EXACT_FORMAT_ATTEMPTS + 1)
    template = concat(
        repeat(regexp_extract(identity, r"[\p{L}\p{N}]", 0), extra_length), identity
    )

    def generate_from_seed(seed: Column) -> Column:
        return (
            when(kind == "given_name", _substitute_given_name(identity, derived_key))
            .when(
                kind.endswith("_name"),
                _generate_name(kind, identity, seed, 2 + attempt // 2),
            )
            .when(kind == "email", _generate_email(template, seed, derived_key))
            .when(
                kind == "ipv4",
                _generate_ipv4(identity, seed, same_widths=not extra_length),
            )
            .when(kind == "ipv6", _generate_ipv6(identity, seed))
            .when(kind == "card", _generate_card_number(template, seed))
            .when(kind == "iban", _generate_iban(identity, seed))
            .when(
                template.rlike("^[0-9A-Fa-f:-]+$"),
                _randomize_characters(template, seed, _HEX_ALPHABETS),
            )
            .otherwise(_randomize_characters(template, seed, _ALPHABETS))
        )

    return let(
        sha2(concat_ws(" ", lit(derived_key), lit(attempt), kind, identity), 256),
        generate_from_seed,
    )


def format_surrogate(kind: Column, surrogate: Column, value: Column) -> Column:
    """Apply the separators and case of the original ``value`` to its surrogate."""
    characters = split(surrogate, "")
    separators = split(value, r"[A-Z\d]")
    with_separators = zip_with(
        separators, characters, lambda sep, digit: concat_ws("", sep, digit)
    )

    def match_case(text: Column) -> Column:
        def match_char_case(old_char: Column, new_char: Column) -> Column:
            return when(old_char != lower(old_char), upper(new_char)).otherwise(
                new_char
            )

        return array_join(
            zip_with(split(value, ""), split(text, ""), match_char_case), ""
        )

    cased_name = when(value == upper(value), upper(surrogate)).when(
        value == lower(value), surrogate
    )
    return (
        when(kind.isin(*_NUMERIC_KINDS), array_join(with_separators, ""))
        .when(kind.endswith("_name"), cased_name.otherwise(initcap(surrogate)))
        .when(kind == "secret", surrogate)
        .when(
            kind == "mac",
            match_case(replace(surrogate, lit(":"), substring(value, 3, 1))),
        )
        .otherwise(
            match_case(
                when(kind == "ipv6", _format_ipv6_like(value, surrogate)).otherwise(
                    surrogate
                )
            )
        )
    )


def _seeded_int(upper_bound: Column | int, seed: Column, index: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(index)), lit(upper_bound)).cast("int")


def _seeded_choice(choices: Sequence[str], seed: Column, index: Column | int) -> Column:
    choice_index = _seeded_int(len(choices), seed, index)
    if isinstance(choices, str):
        return substring(lit(choices), choice_index + 1, 1)
    return lit(list(choices))[choice_index]


def _randomize_characters(
    template: Column, seed: Column, alphabets: dict[str, str]
) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class."""

    def randomize_char(char: Column, index: Column) -> Column:
        candidates = (
            when(char.rlike(pattern), _seeded_choice(alphabet, seed, index))
            for pattern, alphabet in alphabets.items()
        )
        return coalesce(*candidates, char)

    return array_join(transform(split(template, ""), randomize_char), "")


def _substitute_given_name(name: Column, derived_key: str) -> Column:
    """Map a name to another of the same script and gender, using a keyed cyclic permutation to avoid collisions."""
    names, successors = [], []
    for group in GIVEN_NAMES.values():
        shuffled = sorted(
            group,
            key=lambda member: hmac.digest(
                derived_key.encode(), member.encode(), "sha256"
            ),
        )
        names += shuffled
        successors += shuffled[1:] + shuffled[:1]
    return str_to_map(lit(",".join(map("{}:{}".format, names, successors))))[name]


def _generate_name(
    kind: Column, name: Column, seed: Column, n_syllables: int
) -> Column:
    """Generate a name from the first template for ``kind`` that matches the original name."""

    def choose(choices: Column, index: Column) -> Column:
        return choices[_seeded_int(size(choices), seed, index)]

    def render_template(template: Column) -> Column:
        parts = array_append(
            flatten(array_repeat(F.slice(template, 1, 2), n_syllables)), template[2]
        )
        return array_join(
            transform(parts, lambda part, index: choose(split(part, " "), index)), ""
        )

    templates = [
        when(
            (kind == template_kind) & name.rlike(pattern),
            lit([" ".join(choices) for choices in parts]),
        )
        for template_kind, templates_by_pattern in _NAME_TEMPLATES_BY_KIND.items()
        for pattern, parts in templates_by_pattern.items()
    ]
    return let(coalesce(*templates), render_template)


def _generate_email(address: Column, seed: Column, derived_key: str) -> Column:
    """Generate an email address, preserving the top-level domain and mapping each domain consistently."""
    domain = substring_index(address, "@", -1)
    host = regexp_extract(domain, r"^.*\.", 0)
    new_host = let(
        sha2(concat(lit(derived_key), domain), 256),
        lambda host_seed: _randomize_characters(host, host_seed, _ALPHABETS),
    )
    new_user = _randomize_characters(substring_index(address, "@", 1), seed, _ALPHABETS)
    return concat(new_user, lit("@"), new_host, substring_index(domain, ".", -1))


def _generate_ipv4(address: Column, seed: Column, same_widths: bool) -> Column:
    def generate_octet(old_octet: Column, index: Column) -> Column:
        if not same_widths:
            return _seeded_int(256, seed, index)
        width_index = length(old_octet) - 1
        return lit([0, 10, 100])[width_index] + _seeded_int(
            lit([10, 90, 156])[width_index], seed, index
        )

    return array_join(
        transform(split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to all eight groups and strip leading zeros."""
    zero_groups = concat(
        lit(":"), repeat(lit("0:"), _IPV6_GROUPS + 1 - size(split(address, ":")))
    )
    return regexp_replace(replace(address, lit("::"), zero_groups), r"\b0+(?=\w)", "")


def _generate_ipv6(address: Column, seed: Column) -> Column:
    """Generate an IPv6 address, preserving group widths and zero groups so it fits any mention's notation."""

    def replace_group(old_group: Column, new_group: Column) -> Column:
        return when(old_group == "0", old_group).otherwise(
            regexp_replace(new_group, "^0", "1")
        )

    randomized = _randomize_characters(address, seed, _HEX_ALPHABETS)
    return array_join(
        zip_with(split(address, ":"), split(randomized, ":"), replace_group), ":"
    )


def _format_ipv6_like(original: Column, address: Column) -> Column:
    old_groups = split(original, ":")

    def format_group(old_group: Column, index: Column) -> Column:
        offset = when(
            index >= array_position(old_groups, ""), _IPV6_GROUPS - size(old_groups)
        ).otherwise(0)
        return lpad(get(split(address, ":"), index + offset), length(old_group), "0")

    return array_join(transform(old_groups, format_group), ":")


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit and Luhn validity as the original."""
    middle_digits = substring(number, 2, length(number) - 2)
    return let(
        concat(
            left(number, lit(1)),
            _randomize_characters(middle_digits, seed, _HEX_ALPHABETS),
        ),
        lambda payload: concat(
            payload, pmod(_luhn_sum(number) - _luhn_sum(concat(payload, lit("0"))), 10)
        ),
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country_code = left(iban, lit(2))

    def accumulate_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            split(concat(account, country_code, lit("00")), ""),
            lit(0),
            accumulate_mod97,
        )
        return format_string("%s%02d%s", country_code, 98 - remainder, account)

    return let(
        _randomize_characters(substr(iban, lit(5)), seed, _ALPHABETS), build_iban
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(number), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)

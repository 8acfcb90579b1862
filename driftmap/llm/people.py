"""Rule-based person name extraction using titles, known given and family names, and context cues."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    upper,
    when,
)

GENDERS = ("female", "male")

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "aisha alice amanda amy ananya angela anna barbara camille carmen charlotte claudia deborah elena "
        "elizabeth emily emma fatima francesca giulia hannah helen irina isabel jane jennifer jessica julia "
        "karen katharina kimberly laura linda lisa lucia margaret maria marie mary mei melissa michelle "
        "monika nancy natalia nathalie nicole olga olivia patricia priya rachel rebecca sabine sakura sandra "
        "sarah sophie stephanie susan ursula"
    ).split(),
    ("Latin", "male"): (
        "ahmed alexander amit andreas andrew anthony antonio benjamin brian carlos charles christopher "
        "daniel david dmitri edward eric françois george giovanni hans hiroshi ivan jacques james jason "
        "javier jeffrey john jonathan josé joseph joshua juan jürgen kenneth kevin klaus luis matthew "
        "michael miguel mohammed nicolas omar pablo paul peter philippe pierre rahul richard robert ryan "
        "samuel sergei stefan stephen steven thomas timothy wei william wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    ("Cyrillic", "male"): (
        "александр алексей андрей владимир дмитрий иван михаил николай павел сергей"
    ).split(),
    ("Greek", "female"): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    (
        "Greek",
        "male",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Common family names, excluding names that are also ordinary words.
FAMILY_NAMES = (
    "Anderson Chen Davis Dubois Fernandez Garcia Gonzalez Gupta Hernandez Huang Ivanov Johnson Jones Khan "
    "Kim Kowalski Kumar Lee Li Liu Lopez Martinez Moore Müller Nguyen Patel Perez Rodriguez Rossi Sanchez "
    "Santos Sato Schmidt Schneider Sharma Silva Singh Smith Tanaka Taylor Thompson Wang Williams Wilson Wu "
    "Yang Zhang Zhao"
).split()

# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Госпожа".split(),
    "male": "Mr Herr Monsieur Señor Господин".split(),
    None: ["Dr", "Prof"],
}

# Lowercase particles that can precede a family name.
PARTICLES = [
    "bin",
    "da",
    "de",
    "de la",
    "del",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
]

# Context cues that directly precede or follow a person's name and rarely occur with other entities.
LEADING_CUES = [
    "name is ",
    "Dear ",
    "igned by ",
    "ritten by ",
    "Author: ",
    "egards, ",
    "egards,\n",
    "incerely,\n",
]
TRAILING_CUES = [" said", " says", " wrote", " told", " asked", " replied", " was born"]

# Capitalised words that cannot start a name, and suffixes that indicate a place or an organisation.
EXCLUDED_FIRST_WORDS = (
    "A After An And As At Because Before But By Dear For From He Hello Hi His Her However If In It Its Later "
    "My Now Of On Our President She Since So That The Their Then These This To Today When While "
    "With Yesterday"
).split()
EXCLUDED_LAST_WORDS = (
    "Airport Avenue Bank Bay Bridge City College Company Council County Court Department Foundation Group "
    "Hospital Hotel House Inc Institute Island Lake Ltd Ministry Museum News River Road School Square States "
    "Station Street Times University"
).split()

# Scripts written without spaces, where a mention can be directly adjacent to other letters.
UNSPACED_SCRIPTS = r"\u0E00-\u0E7F\u3040-\uD7AF"

# The first lookbehind is implied by the others, but rejects most positions much more cheaply.
WORD_START = rf"(?<![a-z])(?:(?<![\p{{L}}\p{{N}}])|(?<=[{UNSPACED_SCRIPTS}])(?![{UNSPACED_SCRIPTS}]))"
WORD_END = rf"(?![\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]])"


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_TITLE = _regex_alternation(_ALL_TITLES)
_CAPITALISED_WORD = r"(?:Mc|Mac|O['’])?\p{Lu}\p{Ll}++"
_NAME = f"{_CAPITALISED_WORD}(?:-{_CAPITALISED_WORD})?"
_GIVEN_NAME = _regex_alternation(map(str.capitalize, ALL_GIVEN_NAMES))
_PARTICLE = f"(?:{_regex_alternation(PARTICLES)} )?"
_LAST_NAME_PREFIX = rf"(?:\p{{Lu}}\. ?){{0,3}}{_PARTICLE}"
_NOT_PLACE = rf"(?! ?{_regex_alternation(EXCLUDED_LAST_WORDS)}\b)"
_FIRST_NAME = (
    rf"(?!{_regex_alternation([*EXCLUDED_FIRST_WORDS, *_ALL_TITLES])} ){_NAME} "
)
_LAST_NAME = (
    rf"{_LAST_NAME_PREFIX}{_NOT_PLACE}(?!{_TITLE}\b){_NAME}{WORD_END}{_NOT_PLACE}"
)
_TWO_CAPITALISED_WORDS = (
    rf"(?=\p{{Lu}}){WORD_START}(?=[\p{{L}}-]++\.? {_PARTICLE}\p{{Lu}})"
)
_PERSON_PATTERN = _TWO_CAPITALISED_WORDS + _regex_alternation(
    [
        rf"(?:{_TITLE}\.? ){{1,3}}(?:(?:{_GIVEN_NAME} ){{1,2}}|{_NAME} )?{_LAST_NAME_PREFIX}{_NAME}{WORD_END}",
        rf"({_GIVEN_NAME}) (?!\1{WORD_END})(?:{_GIVEN_NAME} )?{_LAST_NAME}",
        rf"{_FIRST_NAME}(?={_LAST_NAME_PREFIX}{_regex_alternation(FAMILY_NAMES)}{WORD_END}){_LAST_NAME}",
        rf"{_FIRST_NAME}{_LAST_NAME}(?={_regex_alternation(TRAILING_CUES)}\b)",
        rf"(?<={_regex_alternation(LEADING_CUES)}){_FIRST_NAME}{_LAST_NAME}",
    ]
)


def extract_person_names(text: Column) -> Column:
    """Extract person names from the text, including any leading titles."""
    return regexp_extract_all(text, lit(_PERSON_PATTERN), 0)


def extract_candidate_names(text: Column) -> Column:
    """Extract distinct pairs of capitalised words that would match if the first were a known given name."""
    pattern = f"{_TWO_CAPITALISED_WORDS}(?=({_FIRST_NAME}{_LAST_NAME}))"
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))


def distinct_name_words(person_names: Column) -> Column:
    """Return the distinct capitalised words in an array of names, excluding titles."""
    words = regexp_extract_all(array_join(person_names, ";"), lit(_CAPITALISED_WORD), 0)
    return array_except(words, lit(_ALL_TITLES))


def given_names_by_title(gender: str, person_names: Column) -> Column:
    """Return the lowercased given names that follow a title associated with ``gender``."""
    pattern = rf"\b{_regex_alternation(TITLES[gender])}\.? (?:{_regex_alternation(TITLES[None])}\.? )*+({_CAPITALISED_WORD})[ -]"
    given_names = regexp_extract_all(array_join(person_names, ";"), lit(pattern), 1)
    return transform(given_names, lambda name: lower(name))


def build_name_pattern(words: Column) -> Column:
    """Build a regex matching the name words, or null if there are none.

    A single word matches as written or in uppercase, and two adjacent words match case-insensitively.
    For example, the pattern for "Dr. Stone" also matches "STONE", but not "a stone".
    """
    alternation = concat(lit("(?:"), array_join(words, "|"), lit(")"))
    template = rf"%1$s|%2$s|(?iu:%1$s(?= %1$s{WORD_END})|(?=%1$s)(?<=\b%1$s )%1$s)"
    return when(
        size(words) > 0, format_string(template, alternation, upper(alternation))
    )

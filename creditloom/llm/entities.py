"""Detecting personal data and secrets in text, with SQL regular expressions.

Structured values are known by their form. A person is known by a listed given name or a title before a capitalised
word; from then on each word of that name is a mention wherever it stands in the same document.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from creditloom.llm.frames import let

GIVEN_NAME = "given_name"
SURNAME = "surname"
CARD = "card"
IPV4 = "ipv4"

# Kinds that are told apart by their digits alone, however those are grouped.
NUMBER_KINDS = (CARD, "phone", "ssn")

# Common given names that are no ordinary words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lisa Lucia Margaret Maria Marie Mary Olivia Priya Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alexander Andrew Antonio Carlos Charles Daniel David Edward Felix George Henry Jacques James Javier "
        "John Joseph Juan Klaus Lukas Matthew Michael Miguel Oliver Pablo Paul Peter Pierre Richard Robert Thomas "
        "William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Άννα Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Χριστίνα".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης".split(),
}
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra".split()

# Endings of surnames that show their bearer's gender.
SURNAME_ENDINGS = "ов ова ев ева ин ина ский ская ος ός ου ού ης ής η ή ας άς ski ska cki cka ová".split()

ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

_LETTER = r"\p{Ll}\p{Lu}"
_START = rf"(?<![{_LETTER}\d])"
_END = rf"(?![{_LETTER}\d])"
_GIVEN = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_NAME_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_SECRET_LABEL = (
    r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?"""
)
_SECRET_CHARACTER = "[!#-&(-~]"
# Prose and source code use these labels too, so a value counts only if it is quoted, has a digit, or touches its "=".
_ASSIGNMENT = (
    rf"""(?:[ \t]{{0,3}}[:=][ \t]{{0,3}}(?:["']|(?={_SECRET_CHARACTER}{{0,99}}\d))|=)"""
)


class EntityPattern(NamedTuple):
    """One way to write a kind of entity. ``value`` is replaced, while ``before`` and ``after`` stay."""

    kind: str
    before: str
    value: str
    after: str = ""


# Where several forms fit at one place, the first wins.
ENTITY_PATTERNS = (
    EntityPattern(
        "secret",
        _SECRET_LABEL + _ASSIGNMENT,
        rf"(?=\S{{0,7}}\p{{Alnum}}){_SECRET_CHARACTER}{{8,}}+",
    ),
    EntityPattern(
        "email",
        "",
        rf"[{_LETTER}\d][{_LETTER}\d._%+-]{{0,63}}+@[{_LETTER}\d.-]{{1,240}}",
        rf"\.[{_LETTER}]{{2,24}}",
    ),
    EntityPattern("secret", "AKIA|ASIA", r"[A-Z\d]{16}"),
    EntityPattern("secret", "gh[oprsu]_|sk-|xox[abp]-", r"\p{Alnum}[\w-]{19,}+"),
    EntityPattern(IPV4, "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    ),
    EntityPattern(
        "phone", r"\+(?:\d{1,3}[ .-]|\d)", r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,12}"
    ),
    EntityPattern(
        CARD,
        "",
        r"(?<!\d\.)(?:\d{16}|[3-6]\d{13,18}|[3-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})",
    ),
)
_NAME_PATTERNS = (
    EntityPattern(GIVEN_NAME, "", _GIVEN),
    EntityPattern(
        SURNAME,
        r"(?:O'|Ma?c(?=\p{Lu}))?",
        r"\p{L}{2,}?",
        f"(?:{'|'.join(SURNAME_ENDINGS)})?",
    ),
)
_FULL_NAME = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{'|'.join(TITLES)})\.? (?:{_NAME_WORD} )?|(?:{_GIVEN} ){{1,3}}(?:\p{{Lu}}\. )?)"
    rf"{_NAME_WORD}(?:-{_NAME_WORD})?{_END}"
)


def mention_pattern(text: Column) -> Column:
    """The regular expression for all mentions in this text: the fixed forms, and the words of its own names."""
    full_names = array_join(regexp_extract_all(text, lit(_FULL_NAME), 0), " ")
    names = array_except(
        regexp_extract_all(full_names, lit(_NAME_WORD), 0), lit(TITLES)
    )
    forms = "|".join(
        "".join(f"(?:{part})" for part in form[1:] if part) for form in ENTITY_PATTERNS
    )
    return concat(
        lit(f"{_START}(?:"), concat_ws("|", lit(forms), names), lit(f"){_END}")
    )


def parse_mention(mention: Column) -> Column:
    """A struct of the mention's ``kind`` and its three parts: ``before``, ``value`` and ``after``."""

    def parsed(form: EntityPattern) -> Column:
        pattern = rf"^({form.before})({form.value})({form.after})\z"
        parts = (
            regexp_extract(mention, pattern, group).alias(EntityPattern._fields[group])
            for group in (1, 2, 3)
        )
        return when(
            mention.rlike(pattern), struct(lit(form.kind).alias("kind"), *parts)
        )

    return coalesce(*map(parsed, (*ENTITY_PATTERNS, *_NAME_PATTERNS)))


def normalize_identity(kind: Column, value: Column) -> Column:
    """What all spellings of one entity share: the digits of a number, or else the value in lower case."""
    lowered = transform(
        split(value, ""), lambda character: left(lower(character), lit(1))
    )
    return when(kind.isin(*NUMBER_KINDS), regexp_replace(value, r"\D", "")).otherwise(
        array_join(lowered, "")
    )


def apply_original_format(kind: Column, value: Column, identity: Column) -> Column:
    """Another identity written the way that ``value`` is: with its grouping of digits, or its capitals."""

    def spelled(characters: Column) -> Column:
        cased = zip_with(
            split(value, ""),
            characters,
            lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
        )
        grouped = interleave(split(value, r"\d"), characters)
        return when(kind.isin(*NUMBER_KINDS), grouped).otherwise(array_join(cased, ""))

    return let(split(identity, ""), spelled)


def interleave(gaps: Column, fillings: Column) -> Column:
    """The text that alternates between two arrays of strings, starting with ``gaps``."""
    return array_join(
        zip_with(gaps, fillings, lambda gap, filling: concat_ws("", gap, filling)), ""
    )

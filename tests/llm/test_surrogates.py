"""All names, addresses, numbers and credentials here are synthetic test data."""

import ipaddress
import random
import re

import pytest

from creditloom.llm.entities import GIVEN_NAMES
from creditloom.llm.surrogates import replace_personal_data
from tests.helpers import physical_plan
from tests.llm.corpus import assert_passes_through, row_multiset, prose

PII_SAMPLES = {
    "Jo.Doe+7@mail3.example.com": "email",
    "ñandú.42@example.org": "email",
    "+1 (017) 555-0113": "phone",
    "212.555.0147": "phone",
    "+49 30 5550 1234": "phone",
    "203.0.113.45": "ipv4",
    "2001:db8:85a3::8a2e:370": "ipv6",
    "900-12-3456": "ssn",
    "4111 1111 1111 1111": "card",
    "0123456789012345": "card",
    "AKIA" + "EXAMPLE2" * 2: "secret",
    'token = "0123456789abcdef0123"': "secret",
    "PASSWORD=Made_Up_For_Tests": "secret",
    '{"password":"madeupvalue","id":1}': "secret",
}
PII_FREE_TEXT = "Version 2.0. Pi is 3.1415926535897932; in 2019 2020 2021 2022, see 1.2.3.4.5, a@b, the token: something. Maria"


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def luhn_remainder(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


@pytest.fixture
def rewrite(documents):
    def pseudonymise(*texts, secret="test"):
        return sorted(
            replace_personal_data(
                documents(list(enumerate(texts))).repartition(3), secret
            ).collect()
        )

    return pseudonymise


def test_replaces_each_pii_type_preserving_format(rewrite):
    *rows, pii_free_row = rewrite(
        *(f"Before: {mention} after." for mention in PII_SAMPLES), PII_FREE_TEXT
    )
    assert (pii_free_row.text, pii_free_row.pii_kinds) == (PII_FREE_TEXT, [])
    for row, (mention, kind) in zip(rows, PII_SAMPLES.items()):
        surrogate = row.text.removeprefix("Before: ").removesuffix(" after.")
        assert (row.pii_kinds, shape(surrogate)) == (
            [kind],
            shape(mention),
        ) and surrogate != mention
        if kind in ("ipv4", "ipv6"):
            ipaddress.ip_address(surrogate)
        if kind == "card":
            assert (surrogate[0], luhn_remainder(surrogate)) == (
                mention[0],
                luhn_remainder(mention),
            )


def test_adjacent_mentions_are_detected_separately(rewrite):
    mentions = sorted(PII_SAMPLES, key=lambda mention: mention.startswith("+49"))
    assert rewrite(" ".join(mentions))[0].pii_kinds == [
        PII_SAMPLES[mention] for mention in mentions
    ]


def test_preserves_length_and_punctuation_of_fuzzed_mentions(rewrite):
    rng = random.Random(5)
    pieces = [
        *PII_SAMPLES,
        "Dr. O'Madeup",
        "Mary McMadeup-Quill",
        "token: ",
        *' ".-:9é\n',
    ]
    texts = [
        "".join(piece[rng.choice([0, 0, 1, 3]) :] for piece in rng.choices(pieces, k=6))
        for _ in range(500)
    ]
    for text, row in zip(texts, rewrite(*texts), strict=True):
        assert (
            re.sub(r"\w", "x", row.text) == re.sub(r"\w", "x", text)
            or "given_name" in row.pii_kinds
        )
        assert None not in row.pii_kinds


def test_entity_variants_share_a_surrogate_that_depends_on_the_secret(
    rewrite, either_size
):
    texts = (
        "a.b@example.com|+1 (212) 555-0147|4111111111111111",
        "A.B@EXAMPLE.COM|212-555-0147|4111-1111-1111-1111",
    )
    first, second = (row.text for row in rewrite(*texts))
    assert re.sub(r"\W", "", first.replace("+1", "")) == re.sub(
        r"\W", "", second.lower()
    )
    assert (
        first
        == rewrite(texts[0])[0].text
        != rewrite(texts[0], secret="another")[0].text
    )


def test_name_surrogates_preserve_gender_script_and_coreference(rewrite):
    latin_text = (
        "Maria Quillfeather met John Quillfeather. Maria left; Mr. Quillfeather stayed."
    )
    latin, cyrillic, greek = (
        row.text for row in rewrite(latin_text, "Ольга Выдумова", "Νίκος Πλαστός")
    )
    female, surname, male = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. \1 left; Mr\. \2 stayed\.", latin
    ).groups()
    assert female in set(GIVEN_NAMES["Latin", "female"]) - {"Maria"}
    assert male in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert surname != "Quillfeather" and shape(surname) == shape("Quillfeather")
    assert cyrillic.split()[0] in set(GIVEN_NAMES["Cyrillic", "female"]) - {"Ольга"}
    assert re.fullmatch(r"\w+ (?!Выдум)[А-Я][а-я]{4}ова", cyrillic)
    assert greek.split()[0] in GIVEN_NAMES["Greek", "male"] and re.fullmatch(
        r"\w+ (?!Πλαστ)[Α-Ω][α-ω]{4}ός", greek
    )


def test_low_cardinality_formats_get_unique_surrogates_disjoint_from_inputs(rewrite):
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    surnames = [f"Dr. {first}{second}" for first in "AEIOU" for second in "aeiou"]
    surrogates = [row.text for row in rewrite(*addresses, *surnames)]
    assert len(set(surrogates) - {*addresses, *surnames}) == len(addresses) + len(
        surnames
    )


def test_handles_edge_case_rows(odd, documents, either_size):
    assert_passes_through(replace_personal_data(odd, "test"), odd)
    long_text = f"{prose(40_000, 1)} {'a.' * 20_000} 203.0.113.45"
    rows = [
        (None, "x@example.com"),
        (None, "x@example.com"),
        (1, "y@example.com"),
        (1, "none"),
        (2, long_text),
    ]
    result_df = replace_personal_data(
        documents(rows).selectExpr("*", "1 AS pii_kinds", "2 AS replacements"), "test"
    )
    expected_counts = {
        (None, ("email",)): 2,
        (1, ("email",)): 1,
        (1, ()): 1,
        (2, ("ipv4",)): 1,
    }
    assert row_multiset(result_df, "doc_id", "pii_kinds") == expected_counts
    rewritten_text = result_df.filter("doc_id = 2").first().text
    assert rewritten_text != long_text and rewritten_text[:-12] == long_text[:-12]
    assert not re.search("Python|Arrow", physical_plan(result_df))


def test_empty_input_returns_no_rows(documents):
    assert replace_personal_data(documents([]), "test").collect() == []

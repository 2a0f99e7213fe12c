"""Replacing personal data by realistic stand-ins, with SQL functions only.

A surrogate is drawn from a keyed hash of its entity, in the entity's own format. Digits become digits, vowels and
consonants stay so within their script, an address keeps valid octets, and a card its network and its Luhn remainder.
A given name becomes another of the same script and gender, and a surname keeps an ending that shows gender.

Throughout the corpus, all mentions of one entity get one surrogate and different entities get different ones. No
surrogate is a value that the corpus really has, except that given names are exchanged among themselves.
"""

from __future__ import annotations

import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from creditloom.columns import column
from creditloom.llm import entities
from creditloom.llm.entities import CARD, GIVEN_NAME, GIVEN_NAMES, IPV4, SURNAME
from creditloom.llm.frames import KEY, join_results, document_key, field, let, unpack
from creditloom.operators.joins import lookup_join
from creditloom.workspace import checkpoint, checkpoint_with_metrics

# Classes of lower-case characters, each with the alphabet that its replacements come from. The first that fits is used.
ALPHABETS = (
    (r"\d", "0123456789"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

# A format can run out of free values. After this many collisions in a row an entity gets a longer surrogate.
_DRAWS_IN_FORMAT = 8
_MAX_DRAWS = 64


def replace_personal_data(
    docs: DataFrame, secret: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace names, emails, phone, card and social security numbers, IP addresses and secrets in the text.

    Adds ``pii_kinds``, the kind of each replaced mention in order. The same corpus and ``secret`` give the same result,
    and whoever has the secret can test guesses at the originals. Only mentions are shuffled to agree on surrogates.

    A text without mentions, also a null or empty one, is unchanged, and texts of any length are searched whole. Every
    row is rewritten from its own text, also if it is repeated or its id is null or shared. Where two entities draw one
    surrogate, the first in sort order keeps it. No documents give no rows. Result columns replace those of their name.
    """
    if not secret:
        raise ValueError("Surrogates need a secret key.")
    key = document_key(id_column, text_column)
    mentions = checkpoint(
        _extract_mentions(
            docs.select(key.alias(KEY), column(text_column).alias("text"))
        )
    )
    surrogates = assign_surrogates(
        mentions.groupBy("kind", "identity").agg(count("*").alias("mentions")), secret
    )
    spelled = entities.apply_original_format(
        col("kind"), col("value"), col("surrogate")
    )
    replacement = struct(
        "number", "kind", concat("before", spelled, "after").alias("text")
    )
    replacements = (
        lookup_join(mentions, surrogates, ["kind", "identity"], "mentions")
        .groupBy(KEY)
        .agg(sort_array(collect_set(replacement)).alias("replacements"))
    )
    text = field(text_column)
    found = col("replacements")
    rewritten = entities.interleave(
        split(text, entities.mention_pattern(text)), found["text"]
    )
    results = {
        text_column: when(found.isNull(), text).otherwise(rewritten),
        "pii_kinds": coalesce(found["kind"], array().cast("array<string>")),
    }
    return unpack(join_results(docs, key, replacements), results)


def assign_surrogates(distinct: DataFrame, secret: str) -> DataFrame:
    """Add a ``surrogate`` to distinct rows of ``kind`` and ``identity``. Those that collide draw again."""
    waiting, settled = checkpoint(distinct), []
    taken = waiting.filter(col("kind") != GIVEN_NAME).select(
        "kind", col("identity").alias("surrogate")
    )
    is_first = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )
    for attempt in range(_MAX_DRAWS):
        drawn, measured = checkpoint_with_metrics(
            waiting.withColumn(
                "surrogate",
                _generate_surrogate(col("kind"), col("identity"), secret, attempt),
            )
            .join(taken.withColumn("taken", lit(True)), ["kind", "surrogate"], "left")
            .withColumn("won", col("taken").isNull() & is_first),
            collisions=count_if(~col("won")),
        )
        settled.append(drawn.filter("won").select(*distinct.columns, "surrogate"))
        if not measured["collisions"]:
            return reduce(DataFrame.union, settled)
        taken = taken.union(settled[-1].select("kind", "surrogate"))
        waiting = drawn.filter("NOT won").select(*distinct.columns)
    raise RuntimeError(
        f"{measured['collisions']} entities found no free surrogate in {_MAX_DRAWS} draws."
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    found = regexp_extract_all("text", entities.mention_pattern(col("text")), 0)
    return (
        texts.select(KEY, posexplode(found).alias("number", "mention"))
        .select(KEY, "number", inline(array(entities.parse_mention(col("mention")))))
        .withColumn("identity", entities.normalize_identity(col("kind"), col("value")))
    )


def _generate_surrogate(
    kind: Column, identity: Column, secret: str, attempt: int
) -> Column:
    extra = max(0, attempt + 1 - _DRAWS_IN_FORMAT)
    model = concat(repeat(regexp_extract(identity, r"[\p{L}\d]", 0), extra), identity)
    draw_key = hmac.new(
        secret.encode(), f"draw {attempt}".encode(), "sha256"
    ).hexdigest()

    def drawn(digest: Column) -> Column:
        scrambled = _scramble(
            model, digest, (kind != SURNAME) & model.rlike(r"^[\da-f:-]++\z")
        )
        return (
            when(kind == GIVEN_NAME, _given_name_mapping(secret)[identity])
            .when(
                kind == IPV4,
                _surrogate_ip_address(identity, digest, keep_widths=not extra),
            )
            .when(kind == CARD, _surrogate_card_number(identity, scrambled))
            .otherwise(scrambled)
        )

    return let(sha2(concat_ws("\n", lit(draw_key), kind, identity), 256), drawn)


def _scramble(model: Column, digest: Column, is_hexadecimal: Column) -> Column:
    """``model`` with each letter and digit drawn anew from its own alphabet."""

    def replaced(character: Column, position: Column, hexadecimal: Column) -> Column:
        alphabet = when(hexadecimal & character.rlike("[a-f]"), "abcdef")
        for members, letters in ALPHABETS:
            alphabet = alphabet.when(character.rlike(members), letters)
        draw = xxhash64(digest, position)
        return let(
            alphabet.otherwise(character),
            lambda own: own.substr(_bounded_int(draw, length(own)) + 1, lit(1)),
        )

    def scrambled(hexadecimal: Column) -> Column:
        return transform(
            split(model, ""),
            lambda character, position: replaced(character, position, hexadecimal),
        )

    return array_join(let(is_hexadecimal, scrambled), "")


def _surrogate_ip_address(
    identity: Column, digest: Column, keep_widths: bool
) -> Column:
    def octet(old: Column, position: Column) -> Column:
        low = element_at(lit([1, 10, 100]), length(old)) if keep_widths else lit(1)
        high = element_at(lit([10, 100, 255]), length(old)) if keep_widths else lit(255)
        return (low + _bounded_int(xxhash64(digest, position), high - low)).cast(
            "string"
        )

    return array_join(transform(split(identity, r"\."), octet), ".")


def _surrogate_card_number(identity: Column, scrambled: Column) -> Column:
    def with_check_digit(body: Column) -> Column:
        check = pmod(_luhn_sum(identity) - _luhn_sum(concat(body, lit("0"))), lit(10))
        return concat(body, check.cast("string"))

    return let(
        concat(left(identity, lit(1)), substr(scrambled, lit(3))), with_check_digit
    )


def _luhn_sum(digits: Column) -> Column:
    def weighed(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), weighed),
        lit(0),
        lambda total, one: total + one,
    )


def _bounded_int(draw: Column, limit: Column) -> Column:
    return pmod(draw, limit).cast("int")


def _given_name_mapping(secret: str) -> Column:
    """A map from each given name to the next of its script and gender, in a circle ordered by the key."""
    names, successors = [], []
    for pool in GIVEN_NAMES.values():
        circle = sorted(
            map(str.lower, pool),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        names += circle
        successors += circle[1:] + circle[:1]
    return map_from_arrays(
        split(lit(" ".join(names)), " "), split(lit(" ".join(successors)), " ")
    )

"""Replacing personal data by surrogates of the same kind.

E-mail addresses, phone, card and social security numbers, IP addresses,
secret keys and names are replaced by made-up ones that follow from a
key and the original alone. So one entity has one surrogate in all documents,
also where its format differs, and nobody without the key can tell which
original it stands for.

A name is found by the title before it, with all its parts; each part is then
replaced wherever it stands in that text, with a title or without. So "Mr. John
Smith", "Mr. Smith" and "Smith" stay one person. Names that no text part gives a
title are not found.

Numbers and IP addresses are permuted, so two of them never share a surrogate.
Names and addresses are drawn by hash; the originals of all documents are
checked for shared surrogates first, and each of those found gets an ending of
its own, which makes it longer than any that was drawn.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import let, stored
from tripflow.plans.tables import read_table

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)"
SECRET = r"\b(?:AKIA[0-9A-Z]{16}|(?:ghp_|sk-)[A-Za-z0-9]{20,}|(?=\w*\d)[0-9A-Fa-f]{32,})\b"
# North American phones, cards of 15 or 16 digits, social security numbers, phones with a country code or a leading 0.
NUMBER = (
    r"(?=[+(\d])(?:(?:(?<![\w+])\+\d{1,3}[ -]?)?(?<!\w)(?:\(\d{3}\)[ -]?\d{3}[ -]?\d{4}|\d{3}[ -]\d{3}[ -]\d{4}|\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}|\d{3}-\d{2}-\d{4}"
    r"|0\d{2,4}[ -]\d{3,4}[ -]?\d{3,4})|(?<![\w+])\+\d{2,3}[ -]?\d{2,5}(?:[ -]?\d{3,4}){2})(?!\w)"
)

# Titles and the gender that a name after them must keep.
TITLES = {"f": ["Frau", "Mme", "Mrs", "Ms", "Miss", "Señora", "Госпожа"], "m": ["Herr", "Monsieur", "Mr", "Señor", "Господин"]}
NAME = "(?=[" + "".join(sorted({t[0] for titles in TITLES.values() for t in titles})) + r"])\b(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.?(?: \p{Lu}(?:\p{L}|-\p{L}|'\p{Lu})+){1,3}"

TITLE = "^(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.? "

ENTITY = "|".join([EMAIL, IP, SECRET, NAME, NUMBER])
# What every text with an entity has; most texts lack it and need no closer search.
HINT = rf"[0-9@]|{NAME}"

# Syllables and endings that made-up names are built from, by script.
SYLLABLES = {
    "latin": [c + v for c in "bcdfghjklmnprstvwxyz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгджзклмнпрстфхцчшщ" for v in "аеиоу"],
}
ENDINGS = {"latin": {"f": "na", "m": "n"}, "cyrillic": {"f": "ва", "m": "в"}}

# Letters for the digits of the number that tells apart originals with the same drawn surrogate.
DIGITS = {"latin": "aeioubdgkm", "cyrillic": "аеиоубдгкм"}


def entities(pattern: str) -> Column:
    """All matches in ``text``, in order."""
    return F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))


def keyed(key: str, *parts: Column | str) -> Column:
    """A number below 2^48 that only the key's holder can foretell."""
    salted = F.concat_ws("\x1f", F.lit(key), *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.sha2(salted, 256), 1, 12), 16, 10).cast("long")


def permuted(key: str, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> tuple[Column, Column]:
    """A one-to-one change of a pair of numbers below the two sizes; the right one always changes."""
    new_right = (right + 1 + keyed(key, kind, "right", left.cast("string")) % (right_size - 1)) % right_size
    return (left + keyed(key, kind, "left", new_right.cast("string"))) % left_size, new_right


def number_surrogate(found: Column, key: str) -> Column:
    """Other digits in the same format; a country code stays."""
    code = F.regexp_extract(found, r"^\+\d{1,3}[ -]?(?=\(?\d{2})", 0)

    def changed(rest: Column) -> Column:
        digits = F.regexp_replace(rest, r"\D", "")
        half = F.floor(F.length(digits) / 2).cast("int")
        size = lambda n: F.pow(F.lit(10.0), n).cast("long")
        left, right = permuted(key, "number", F.left(digits, half).cast("long"), F.substr(digits, half + 1).cast("long"), size(half), size(F.length(digits) - half))
        new = F.concat(F.lpad(left.cast("string"), half, "0"), F.lpad(right.cast("string"), F.length(digits) - half, "0"))
        placed = let(
            new,
            lambda d: F.aggregate(
                F.split(rest, ""),
                F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
                lambda acc, c: F.when(c.rlike(r"\d"), F.struct(F.concat(acc["out"], F.substr(d, acc["next"], F.lit(1))).alias("out"), (acc["next"] + 1).alias("next"))).otherwise(
                    F.struct(F.concat(acc["out"], c).alias("out"), acc["next"].alias("next"))
                ),
                lambda acc: acc["out"],
            ),
        )
        return placed

    return F.concat(code, let(F.substr(found, F.length(code) + 1), changed))


def ip_surrogate(found: Column, key: str) -> Column:
    octet = [F.split(found, r"\.")[i].cast("long") % 256 for i in range(4)]
    high, low = permuted(key, "ip", octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], F.lit(65536), F.lit(65536))
    return F.concat_ws(".", *[x.cast("string") for n in (high, low) for x in (F.floor(n / 256), n % 256)])


def syllables(number: Column, script: str, count: int) -> Column:
    listed = F.array(*map(F.lit, SYLLABLES[script]))
    return F.concat(*[F.get(listed, (F.floor(number / 100**i) % 100).cast("int")) for i in range(count)])


def apart(number: Column, script: str) -> Column:
    """Letters that differ for each number; none for null."""
    return F.coalesce(F.translate(number.cast("string"), "0123456789", DIGITS[script]), F.lit(""))


def drawn_name(part: Column, key: str) -> Column:
    """A made-up word in the script of a part of a name, without its ending."""
    of = lambda script: F.initcap(syllables(keyed(key, "name", F.lower(part)), script, 5))
    return F.when(part.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def name_parts(found: Column) -> Column:
    """The words of a name after its title, if it has one."""
    return F.split(F.regexp_replace(found, TITLE, ""), " ")


def name_surrogate(found: Column, key: str, number: Callable[[Column], Column], titled: Column) -> Column:
    """Another name in the same script; the endings follow the first title that a part has in the text."""

    def replaced(part: Column) -> Column:
        title = F.regexp_extract(F.try_element_at(F.filter(titled, lambda t: F.array_contains(name_parts(t), part)), F.lit(1)), r"^\p{L}+", 0)
        female = F.coalesce(title.isin(TITLES["f"]), F.lit(False))
        of = lambda script: F.concat(apart(number(F.lower(part)), script), F.when(female, ENDINGS[script]["f"]).otherwise(ENDINGS[script]["m"]))
        return F.concat(drawn_name(part, key), F.when(part.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin")))

    return F.concat(F.regexp_extract(found, TITLE, 0), F.array_join(F.transform(name_parts(found), replaced), " "))


def email_surrogate(found: Column, key: str, number: Column) -> Column:
    """Another address; those of one domain stay together."""
    domain = F.lower(F.substring_index(found, "@", -1))
    user = F.concat(syllables(keyed(key, "user", F.lower(found)), "latin", 5), apart(number, "latin"))
    return F.concat(user, F.lit("@"), syllables(keyed(key, "domain", domain), "latin", 5), F.lit(".example"))


def surrogate(found: Column, key: str, number: Callable[[Column], Column], titled: Column) -> Column:
    """The surrogate of one entity of a text.

    ``number`` sets apart addresses and parts of names that would share one;
    ``titled`` are all names of the text that have a title.
    """
    secret = F.when(found.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.left(F.sha2(F.concat(F.lit(key), found), 256), F.lit(16))))).otherwise(
        F.concat(F.regexp_extract(found, r"^(?:ghp_|sk-)", 0), F.left(F.repeat(F.sha2(F.concat(F.lit(key), found), 256), F.lit(4)), F.length(found) - F.length(F.regexp_extract(found, r"^(?:ghp_|sk-)", 0))))
    )
    secret = F.when(found == F.upper(found), F.upper(secret)).otherwise(secret)
    return (
        F.when(found.contains("@"), email_surrogate(found, key, number(F.lower(found))))
        .when(found.rlike(rf"^{IP}$"), ip_surrogate(found, key))
        .when(found.rlike(rf"^{SECRET}$"), secret)
        .when(found.rlike(r"^\p{L}"), name_surrogate(found, key, number, titled))
        .otherwise(number_surrogate(found, key))
    )


def people(found: Column) -> Column:
    """What surrogates are drawn for: an address, or each part of a name whatever its title."""
    return F.when(found.contains("@"), F.array(F.lower(found))).otherwise(F.transform(name_parts(found), F.lower))


def clashes(docs: DataFrame, key: str) -> DataFrame:
    """``text_id`` and ``numbers``, by person, for texts with names or addresses that drew the surrogate of another one."""
    found = docs.select(F.md5("text").alias("text_id"), F.explode(entities(f"{EMAIL}|{NAME}")).alias("found"))
    held = found.select("text_id", F.explode(people(F.col("found"))).alias("person"))
    person = F.col("person")
    drawn = F.when(person.contains("@"), email_surrogate(person, key, F.lit(None).cast("long"))).otherwise(drawn_name(person, key))
    drawn = held.select("person").distinct().withColumn("drawn", F.lower(drawn))
    shared = drawn.groupBy("drawn").agg(F.sort_array(F.collect_list("person")).alias("people")).filter("size(people) > 1")
    numbers = stored(shared.select(F.posexplode("people").alias("number", "person")).filter("number > 0"), "surrogate-numbers")
    found = held.join(numbers, "person").select("text_id", "person", F.col("number").cast("long").alias("number")).distinct()
    return stored(found.groupBy("text_id").agg(F.map_from_entries(F.collect_list(F.struct("person", "number"))).alias("numbers")), "texts-with-shared-surrogates")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities``.

    Null and empty texts stay as they are and hold no entities; a text of any
    length is searched whole. All other columns, whatever their names, and rows
    that repeat are left alone.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    others = [c for c in docs.columns if c not in ("text", "n_entities")]
    # Other columns travel as one, so that none can clash.
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row")
    numbered = docs.select(row, "text", F.md5("text").alias("text_id")).join(clashes(docs, key), "text_id", "left")
    titled = numbered.select("row", "text", "numbers", entities(NAME).alias("titled"))
    # Names of a text are entities by themselves there, longer parts first.
    parts = F.array_distinct(F.flatten(F.transform("titled", name_parts)))
    plain = F.concat(F.lit(r"|(?<![\p{L}-])(?:"), F.array_join(F.reverse(F.array_sort(parts)), "|"), F.lit(r")(?![\p{L}-])"))
    named = F.size("titled") > 0
    pattern = F.concat(F.lit(ENTITY), plain)

    def rebuilt(between: Column, found: Column) -> Column:
        new = F.transform(found, lambda m: surrogate(m, key, lambda person: F.try_element_at("numbers", person), F.col("titled")))
        return F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    found = F.when(named, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(entities(ENTITY))
    between = F.when(named, F.split("text", pattern, -1)).otherwise(F.split("text", ENTITY, -1))
    both = let(found, lambda m: F.struct(F.when(F.size(m) > 0, rebuilt(between, m)).otherwise(F.col("text")).alias("text"), F.size(m).alias("n")))
    replaced = titled.select("row", "text", both.alias("new"))
    return replaced.select(
        *[F.col("row").getField(c).alias(c) for c in others],
        F.when(F.col("new").isNotNull(), F.col("new.text")).alias("text"),
        F.coalesce("new.n", F.lit(0)).alias("n_entities"),
    )


def surrogate_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    Without a ``key`` a new one is drawn for this run and forgotten, so nobody
    can work out the originals; give one to have the same surrogates again.
    """
    return with_surrogates(read_table(spark, data_dir, "documents").select("doc_id", "text"), key or secrets.token_hex(32))

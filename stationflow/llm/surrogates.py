"""Replacing personal data by keyed surrogates, in DataFrame functions only.

E-mail addresses, phone and card numbers, identity numbers, IP addresses, access
tokens and titled names are found in the texts, and every further mention of such a
name in the same text. Every distinct one gets a surrogate of its own type from a keyed
hash: numbers keep their length and punctuation (cards also whether their check digit
holds, phone numbers their country code), names keep the title's gender and their script. Different spellings of one entity (spaces in a number,
capitals in an address) share a surrogate.

Surrogates are checked over the whole table: where two entities drew the same
one, or one that is itself present in the texts, one of them draws again until
none is left. So equal entities stay equal and different ones stay different.

Defined results: texts without personal data, and null or empty ones, stay as
they are; rows may repeat and hold null ids; all columns stay; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.session import fresh_dir

MALE = r"Mr|Herr|Señor|Sr|Monsieur|Signor|г-н|господин|κύριος"
FEMALE = r"Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Signora|г-жа|госпожа|κυρία"
ADDRESS = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
TOKEN = r"(?=[A-Za-z0-9_+/-]{16})(?<=(?i:token|secret|password|api_key|apikey)\s{0,3}[=:]\s{0,3}[\"']?)[A-Za-z0-9_+/-]{16,}+"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.])\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
CARD = r"(?<![\d.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
IDENTITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
EITHER = r"Dr|Prof|Professor|Doctor"
NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-\p{Lu}\p{Ll}++)*+"
NAMES = rf"{NAME_WORD}(?: {NAME_WORD}){{0,2}}"
#: The names that follow a title; the title itself stays.
NAME = rf"(?=\p{{Lu}})(?<=(?<![\p{{L}}])(?:{MALE}|{FEMALE}|{EITHER})\.? )(?!(?:{MALE}|{FEMALE}|{EITHER})\b){NAMES}"
PEOPLE = ("male", "female", "person")
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ENTITY = "|".join(f"(?:{p})" for p in (ADDRESS, CARD, PHONE, IP, IDENTITY, TOKEN, NAME))

#: Cheap signs of each kind; most texts show none and are spared the full search.
NUMBER_SIGN = r"\d[\d.() -]{5,}\d"
TOKEN_SIGN = r"(?i)(?:token|secret|password|api_?key)\s{0,3}[=:]"
NAME_SIGN = rf"(?=[MHSFDPгκ])(?:{MALE}|{FEMALE}|{EITHER})\.? \p{{Lu}}"

#: Letters that names are made of, consonants before vowels, place by place the same sounds.
LATIN, CYRILLIC, GREEK = "bdfgklmnprstvzxhaeio", "бдфгклмнпрствзхжаеио", "βδφγκλμνπρστψζξθαειο"


def _hash_number(seed: Column, at: Column | int, below: int) -> Column:
    """A number from the hex digits of a hash; places beyond its end start over."""
    start = F.pmod(F.lit(at) * 3, F.lit(60)) + 1
    return F.pmod(F.conv(F.substring(seed, start, 5), 16, 10).cast("int"), F.lit(below))


def _luhn(digits: Column) -> Column:
    """The check sum of a card number, modulo 10."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (
        F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10


def _digits(seed: Column, count: Column, first: int = 0) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _hash_number(seed, i + first, 10).cast("string")), "")


def _name(seed: Column, syllables: Column) -> Column:
    def syllable(i):
        return F.concat(F.substring(F.lit(LATIN), _hash_number(seed, i * 2, 16) + 1, F.lit(1)),
                        F.substring(F.lit(LATIN), _hash_number(seed, i * 2 + 1, 4) + 17, F.lit(1)))

    return F.array_join(F.transform(F.sequence(F.lit(1), syllables), syllable), "")


def _draw(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity in its plain form, for one attempt."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, attempt.cast("string")), 256)
    size = F.length(entity)
    lead = F.substring(entity, F.lit(1), F.lit(1))
    card = F.concat(lead, _digits(seed, F.lit(14)))
    # The last digit has weight one, so it can set the sum to the original's.
    card = F.concat(card, F.pmod(_luhn(entity) - _luhn(F.concat(card, F.lit("0"))), F.lit(10)).cast("string"))
    country = F.regexp_extract(entity, COUNTRY, 0)
    address = F.concat(_name(seed, F.lit(4)), F.lit("."), F.substring(seed, 41, 8), F.lit("@example.net"))
    ip = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_hash_number(seed, i * 2, 254) + 1).cast("string")), ".")
    token = F.substring(F.repeat(seed, F.ceil(size / 64).cast("int")), F.lit(1), size)
    name = _name(seed, F.lit(3) + attempt)
    script = (F.when(entity.rlike(r"\p{IsCyrillic}"), F.translate(name, LATIN, CYRILLIC))
              .when(entity.rlike(r"\p{IsGreek}"), F.translate(name, LATIN, GREEK)).otherwise(name))
    ending = (F.when(entity.rlike(r"\p{IsCyrillic}"), "в").when(entity.rlike(r"\p{IsGreek}"), "ς").otherwise("n"))
    return (F.when(kind == "card", card).when(kind == "address", address).when(kind == "ip", ip).when(kind == "token", token)
            .when(kind == "male", F.concat(script, ending)).when(kind.isin("female", "person", "family"), script)
            .when(kind.startswith("phone"), F.concat(country, _digits(seed, size - F.length(country))))
            .otherwise(F.concat(lead, _digits(seed, size - 1))))


def _kind(entity: Column, before: Column) -> Column:
    """The type of a match; for names, the gender of the title before it."""
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    return (
        F.when(entity.contains("@"), "address")
        .when(entity.rlike(f"^{NAMES}$") & before.rlike(rf"(?<!\p{{L}})(?:{FEMALE})\.? $"), "female")
        .when(entity.rlike(f"^{NAMES}$") & before.rlike(rf"(?<!\p{{L}})(?:{MALE})\.? $"), "male")
        .when(entity.rlike(f"^{NAMES}$") & before.rlike(rf"(?<!\p{{L}})(?:{EITHER})\.? $"), "person")
        .when(entity.rlike(rf"^(?:{IP})$"), "ip")
        .when(entity.rlike(rf"^(?:{CARD})$") & ~before.rlike(r"[=:]\s{0,3}[\"']?$"), "card")
        .when(entity.rlike(rf"^(?:{PHONE})$") & entity.startswith("+"), F.concat(F.lit("phone"), digits.cast("string")))
        .when(entity.rlike(rf"^(?:{PHONE})$") | entity.rlike(rf"^(?:{IDENTITY})$"), F.concat(F.lit("number"), digits.cast("string")))
        .otherwise("token")
    )


def _draw_all(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """kind, entity, surrogate: drawn again until no surrogate is taken twice or is itself an entity."""
    spark = entities.sparkSession
    drawn, turn = entities.withColumn("attempt", F.lit(0)), 0
    while True:
        drawn.withColumn("surrogate", _draw(F.col("kind"), F.col("entity"), F.col("attempt"), key)).write.parquet(f"{folder}/drawn-{turn}")
        drawn, turn = spark.read.parquet(f"{folder}/drawn-{turn}"), turn + 1
        # Family and given names share one space, so that a name never stands for two people's.
        taken = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "entity")).alias("keeper"), F.count("*").alias("n"))
        lost = drawn.join(taken.where("n > 1"), "surrogate").where(F.struct("attempt", "kind", "entity") != F.col("keeper")).select("kind", "entity")
        present = drawn.join(drawn.select(F.col("entity").alias("surrogate")).distinct(), "surrogate", "left_semi").select("kind", "entity")
        again = lost.union(present).distinct().withColumn("again", F.lit(1))
        if again.isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        drawn = drawn.join(again, ["kind", "entity"], "left").select("kind", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def _written_like(entity: Column, surrogate: Column) -> Column:
    """A surrogate in the entity's spelling: digits between the same signs, or the same capitals."""
    def place(c, i):
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike(r"^\d$"), F.substring(surrogate, before, F.lit(1))).otherwise(c)

    spelled = F.array_join(F.transform(F.split(entity, ""), place), "")
    capitals = F.when((entity == F.upper(entity)) & (entity != F.lower(entity)), F.upper(surrogate)).otherwise(surrogate)
    return F.when(surrogate.rlike(r"^\d+$") & entity.rlike(r"^[\d+() .-]+$"), spelled).otherwise(capitals)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The same rows with surrogates in ``text``; the hashes are keyed by ``key``."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "surrogates")
    text = F.col("text")
    sign = text.contains("@") | text.rlike(NUMBER_SIGN) | text.rlike(NAME_SIGN) | ((text.contains("=") | text.contains(":")) & text.rlike(TOKEN_SIGN))
    holds = F.coalesce(sign & text.rlike(ENTITY), F.lit(False))
    docs.where(holds).select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    text = F.col("doc.text")
    matches = found.select(
        "row", F.split(text, ENTITY, -1).alias("between"), F.posexplode(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).alias("at", "match"))
    matches = matches.select("row", "at", "match", _kind(F.col("match"), F.element_at("between", F.col("at") + 1)).alias("kind"))
    # A name is one entity per word, the last of several being the family's.
    words = F.when(F.col("kind").isin(*PEOPLE), F.split("match", " ")).otherwise(F.array("match"))
    parts = matches.select("row", "at", "kind", F.size(words).alias("words"), F.posexplode(words).alias("word", "part"))
    parts = parts.withColumn("kind", F.when(F.col("kind").isin(*PEOPLE) & (F.col("word") == F.col("words") - 1), "family").otherwise(F.col("kind")))
    digits = F.col("kind").rlike("^(number|phone)") | (F.col("kind") == "card")
    parts = parts.withColumn("entity", F.when(digits, F.regexp_replace("part", r"\D", "")).otherwise(F.lower("part")))
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    surrogates = _draw_all(parts.select("kind", "entity").distinct(), key, folder)
    is_name = F.col("kind").isin(*PEOPLE, "family")
    written = F.when(is_name, F.initcap("surrogate")).otherwise(_written_like(F.col("part"), F.col("surrogate")))
    new = parts.join(surrogates, ["kind", "entity"]).select("row", F.struct("at", "word", written.alias("new")).alias("new"),
                                                          F.when(is_name, F.struct("part", written.alias("new"))).alias("name"))
    new = new.groupBy("row").agg(F.array_sort(F.collect_list("new")).alias("new"), F.array_sort(F.collect_set("name")).alias("names"))
    whole = F.transform(F.col("between"), lambda part, i: F.concat(part, F.array_join(F.transform(F.filter("new", lambda n: n["at"] == i), lambda n: n["new"]), " ")))
    changed = found.join(new, "row").withColumn("between", F.split(text, ENTITY, -1)).withColumn("changed", F.array_join(whole, ""))
    # A person named once is also known by each part of the name, without a title.
    changed = changed.withColumn("changed", F.aggregate("names", F.col("changed"), lambda text, name: F.regexp_replace(
        text, F.concat(F.lit(r"(?<![\p{L}\p{N}])"), name["part"], F.lit(r"(?![\p{L}\p{N}])")), name["new"])))
    changed = changed.select(*[F.col("changed").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
    return docs.where(~holds).unionByName(changed)

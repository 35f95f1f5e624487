"""Personal data replaced by keyed surrogates of the same kind and format.

Mail addresses, telephone and card numbers, social security numbers, IP addresses, secrets and names
are found by expressions. Equal entities get equal surrogates in the whole corpus, different ones
different surrogates:

* Numbers are permuted by a keyed Feistel network over their digits, which can't map two numbers to
  one, nor a number to itself. How a number is written doesn't matter, and its surrogate is written
  the same way. Country codes and the first part of an IP address stay.
* Names are replaced word by word. Once a document names a person with a title or a well-known given
  name, each further mention of these words in it is replaced alike.
* Words and mail addresses are made from a keyed hash. Where two collide, all but one get a suffix.

Everything is written with Spark's own functions.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.texts import read_table
from clickcredit.session import new_run_dir

#: Setting that holds the secret key.
KEY_SETTING = "spark.clickcredit.surrogateKey"

#: Each expression first looks at one character, which rules most places out.
_BYTE = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
EMAIL = r"(?<![\p{L}\p{N}_.+%-])[\p{L}\p{N}_.+%-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
IP_ADDRESS = rf"(?=\d)(?<![\p{{L}}\p{{N}}.]){_BYTE}(?:\.{_BYTE}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)"
PHONE = r"(?=[+(\d])(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4})(?![\p{L}\p{N}])"
SOCIAL_SECURITY = r"(?=\d)(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])"
CARD = r"(?=\d)(?<![\p{L}\p{N}.])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
SECRET = r"(?=[0-9a-fA-F])(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])"
ENTITY = "|".join((EMAIL, IP_ADDRESS, PHONE, SOCIAL_SECURITY, SECRET, CARD))
#: Country codes by the international numbering plan.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Titles and well-known given names tell a name from other capital words, and the gender.
FEMALE_TITLES = r"(?:Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Госпожа|Г-жа)"
MALE_TITLES = r"(?:Mr|Herr|Señor|Sr|Monsieur|Господин|Г-н)"
FEMALE = (
    "Alice Amanda Andrea Angela Anna Barbara Brigitte Carmen Catherine Christine Claudia Deborah Diana Dorothy Elena Elizabeth Emily Emma"
    " Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Martina Mary Michelle Monika Nancy Nicole"
    " Patricia Rebecca Sandra Sarah Sharon Sophie Stephanie Susan Teresa Ursula"
).split()
MALE = (
    "Adam Alexander Andreas Anthony Antonio Benjamin Brian Carlos Charles Daniel David Edward Felix Fernando George Gregory Hans Henri James"
    " Jason Jean John Jonas Jonathan Joseph Juan Kevin Klaus Louis Manuel Martin Matthew Michael Miguel Nicholas Oliver Patrick Paul Peter"
    " Philippe Richard Robert Stefan Steven Thomas Timothy William Wolfgang"
).split()
FEMALE_CYRILLIC = "Анна Вера Елена Ирина Мария Наталья Нина Ольга Светлана София Татьяна Юлия".split()
MALE_CYRILLIC = "Алексей Антон Борис Виктор Денис Дмитрий Иван Максим Николай Олег Павел Сергей".split()
GIVEN = (FEMALE, MALE, FEMALE_CYRILLIC, MALE_CYRILLIC)

WORD = r"(?=\p{Lu})(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+(?![\p{L}\p{N}])"
_TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES})\.? "
_PART = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_KNOWN = rf"(?:{'|'.join(name for names in GIVEN for name in names)})(?:-\p{{Lu}}\p{{Ll}}+)?"
NAME = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{_TITLE}{_PART}(?:(?: \p{{Lu}}\.)? {_PART}){{0,2}}|{_KNOWN}(?:(?: \p{{Lu}}\.)? {_PART}){{1,2}})(?!\p{{L}})"

_HEX = "0123456789abcdef"
_LETTERS, _CYRILLIC = "abdefgiklmnoprst", "абдефгиклмнопрст"
#: Letters of a surrogate word before its ending; more than any given name above has.
_STEM = 10
_ENDINGS = {"female": "a", "male": "o", "family": "en"}


def read_key(spark: SparkSession) -> str:
    """The key of the session's settings. Without one, a random key serves for this run alone:
    its surrogates can't be made again."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def permute(left: Column, right: Column, left_size: Column, right_size: Column, kind: Column, key: str) -> Column:
    """Another (left, right) below the same sizes, by a keyed permutation without fixed points:
    four Feistel steps, a shift by one, and the steps back."""

    def step(state: Column, number: Column) -> Column:
        def moved(half: str, other: str, size: Column) -> Column:
            text = F.concat_ws("|", F.lit(key), kind, F.abs(number).cast("string"), state[other].cast("string"))
            draw = F.conv(F.substr(F.sha2(text, 256), F.lit(1), F.lit(15)), 16, 10).cast("long") % size
            return F.pmod(state[half] + F.signum(number).cast("long") * draw, size)

        shifted = F.when(number == 0, F.pmod(state["right"] + 1, right_size)).when(number % 2 == 0, moved("right", "left", right_size))
        return F.struct(
            F.when(number % 2 != 0, moved("left", "right", left_size)).otherwise(state["left"]).alias("left"),
            shifted.otherwise(state["right"]).alias("right"),
        )

    steps = F.array(*map(F.lit, (1, 2, 3, 4, 0, -4, -3, -2, -1)))
    return F.aggregate(steps, F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), step)


def other_digits(entity: Column, key: str) -> Column:
    """Other digits for those of a number after its country code."""
    code = F.regexp_extract(entity, COUNTRY_CODE, 0)
    digits = F.regexp_replace(F.substr(entity, F.length(code) + 1), r"\D", "")
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda places: F.rpad(F.lit("1"), places + 1, F.lit("0")).cast("long")
    left = F.coalesce(F.substr(digits, F.lit(1), half).try_cast("long"), F.lit(0))
    moved = permute(left, F.substr(digits, half + 1), power(half), power(rest), F.concat_ws("|", code, F.length(digits).cast("string")), key)
    written = lambda pair: F.concat(F.lpad(pair["left"].cast("string"), half, F.lit("0")), F.lpad(pair["right"].cast("string"), rest, F.lit("0")))
    return F.transform(F.array(moved), written)[0]


def write_digits(entity: Column, digits: Column) -> Column:
    """``entity`` with ``digits`` in place of those after its country code."""
    code = F.regexp_extract(entity, COUNTRY_CODE, 0)

    def character(c: Column, at: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(entity, F.length(code) + 1, at - F.length(code)), r"\D", ""))
        return F.when((at >= F.length(code)) & c.rlike(r"\d"), F.substr(digits, before + 1, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(entity, ""), character), "")


def other_address(entity: Column, key: str) -> Column:
    """An IP address with the same first part and others after it."""
    parts = F.split(entity, r"\.")
    first, second, third, fourth = (parts[at].cast("long") for at in range(4))
    size = F.lit(4096)
    moved = permute(second * 16 + F.floor(third / 16), third % 16 * 256 + fourth, size, size, first.cast("string"), key)
    written = lambda pair: F.concat_ws(
        ".", parts[0], F.floor(pair["left"] / 16).cast("string"), (pair["left"] % 16 * 16 + F.floor(pair["right"] / 256)).cast("string"), (pair["right"] % 256).cast("string")
    )
    return F.transform(F.array(moved), written)[0]


def next_names(key: str) -> Column:
    """A map from each well-known given name to another of the same gender and script."""
    pairs = []
    for names in GIVEN:
        order = sorted(names, key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        pairs += [F.lit(name) for pair in zip(order, order[1:] + order[:1]) for name in pair]
    return F.create_map(*pairs)


def map_entities(entities: DataFrame, key: str) -> DataFrame:
    """(entity, kind, surrogate) for each distinct row of ``entities``.

    ``kind`` is family, female or male for words of names, and null or missing for all else.
    """
    if "kind" not in entities.columns:
        entities = entities.withColumn("kind", F.lit(None).cast("string"))
    entity, kind = F.col("entity"), F.col("kind")
    start = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(entity)), 256)
    letters = F.translate(start, _HEX, _LETTERS)
    ending = F.create_map(*[F.lit(text) for pair in _ENDINGS.items() for text in pair])[kind]
    word = F.concat(F.initcap(F.substr(letters, F.lit(1), F.lit(_STEM))), ending)
    hexadecimal = F.substr(F.repeat(F.concat(start, F.sha2(start, 256)), 1 + F.floor(F.length(entity) / 128).cast("int")), F.lit(1), F.length(entity))
    mail = F.concat(F.substr(letters, F.lit(1), F.lit(8)), F.lit("@"), F.substr(letters, F.lit(9), F.lit(8)))
    is_mail, known = entity.contains("@"), next_names(key)[entity]
    hashed = F.when(is_mail, mail).when(kind.isNotNull(), word)

    # Of different entities with one hash, the first keeps it; the others are numbered in letters.
    place = F.dense_rank().over(Window.partitionBy("_hashed").orderBy(F.lower("entity"), "kind")) - 1
    suffix = F.when(place == 0, "").otherwise(F.translate(F.lower(F.hex(place)), _HEX, _LETTERS))
    checked = entities.distinct().withColumn("_hashed", hashed)
    # Only hashed surrogates can collide: the others needn't meet.
    collided = checked.where("_hashed is not null").withColumn("_hashed", F.concat("_hashed", suffix))
    made = F.when(is_mail, F.concat("_hashed", F.lit(".example.com"))).when(known.isNotNull(), known)
    made = made.when(entity.rlike(r"\p{IsCyrillic}"), F.initcap(F.translate(F.lower("_hashed"), _LETTERS, _CYRILLIC))).otherwise(F.col("_hashed"))
    names = collided.select("entity", "kind", made.alias("surrogate"))

    is_secret = entity.rlike(f"^(?:{SECRET})$")
    exact = (
        F.when(is_secret & entity.rlike("[A-F]"), F.upper(hexadecimal))
        .when(is_secret, hexadecimal)
        .when(entity.rlike(f"^(?:{IP_ADDRESS})$"), other_address(entity, key))
        .otherwise(write_digits(entity, F.col("_digits")))
    )
    numbers = checked.where("_hashed is null").withColumn("_digits", F.when(~is_secret, other_digits(entity, key)))
    return names.unionByName(numbers.select("entity", "kind", exact.alias("surrogate")))


def name_words(name: Column) -> Column:
    """The words of a name with their kind: the last part is the family's, those before are given."""
    bare = F.regexp_replace(name, f"^{_TITLE}", "")
    given = F.regexp_extract_all(F.regexp_extract(bare, r"^(.*) ", 1), F.lit(WORD), F.lit(0))
    known_female = F.array(*[F.lit(each) for each in FEMALE + FEMALE_CYRILLIC])
    female = name.rlike(f"^{FEMALE_TITLES}\\b") | (~name.rlike(f"^{_TITLE}") & F.array_contains(known_female, given[0]))
    kind = lambda at: F.when(at >= F.size(given), "family").when(female, "female").otherwise("male")
    return F.transform(F.regexp_extract_all(bare, F.lit(WORD), F.lit(0)), lambda word, at: F.struct(word.alias("entity"), kind(at).alias("kind")))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` (doc_id, text, ...) with surrogates in their texts; all columns stay.

    ``key`` decides the surrogates: keep it secret, and keep it for texts that belong together.
    Null texts and texts without personal data stay as they are, and so do repeated rows. Rows of
    one doc_id count as one document. Texts may have any length.
    """
    row = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("row")
    # All but names have a digit or an at sign, which is quickly told.
    may_hold = F.col("text").rlike("[0-9@]")
    affected = F.coalesce(F.when(may_hold, F.col("text").rlike(ENTITY)).otherwise(False) | F.col("text").rlike(NAME), F.lit(False))
    others = F.when(may_hold, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    numbers = F.transform(others, lambda each: F.struct(each.alias("entity"), F.lit(None).cast("string").alias("kind")))
    words = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(NAME), F.lit(0)), name_words))
    found = documents.select(row, F.explode(F.array_distinct(F.concat(numbers, words))).alias("own"))
    # A word has one kind in a document, so that all its mentions agree.
    entities = found.groupBy("row", F.col("own.entity").alias("entity")).agg(F.coalesce(F.max("own.kind"), F.lit("")).alias("kind"))
    # Stored, since both the surrogates and the documents need them.
    folder = new_run_dir(documents.sparkSession, "surrogates")
    entities.write.parquet(f"{folder}/entities")
    entities = documents.sparkSession.read.parquet(f"{folder}/entities")
    surrogates = map_entities(entities.select("entity", F.nullif("kind", F.lit("")).alias("kind")).distinct(), key)
    surrogates = surrogates.withColumn("kind", F.coalesce("kind", F.lit("")))
    by_row = entities.join(surrogates, ["entity", "kind"]).groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("own"))

    kept = F.struct(*documents.columns).alias("kept")
    anything = f"{ENTITY}|{WORD}"
    mentions = F.regexp_extract_all("text", F.lit(anything), F.lit(0)).alias("found")
    joined = documents.where(affected).select(row, kept, mentions, F.split("text", anything, -1).alias("between")).join(by_row, "row")
    pieces = F.transform("between", lambda part, at: F.concat(part, F.coalesce(F.try_element_at("own", F.get("found", at)), F.get("found", at), F.lit(""))))
    text = F.array_join(pieces, "").alias("text")
    replaced = joined.select(*[text if name == "text" else F.col("kept")[name].alias(name) for name in documents.columns])
    return documents.where(~affected).unionByName(replaced)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), read_key(spark))

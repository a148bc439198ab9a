"""Personal data replaced by surrogates of the same kind.

Mail addresses, phone and card numbers, IP addresses, secrets and titled names are found by
pattern. Phone numbers without a country code need the grouping of one, and secrets other than
hexadecimal ones a word such as key or password before them, so that plain numbers and words stay. A surrogate is derived from the entity with a key: the same entity gets the
same surrogate in every document, in the same format, case and script, and for names of
the same gender as the title. A name is replaced word by word, so that a surname alone and
with first names stays recognisable as one. Surrogates of all entities are compared, and
whoever would share one, or get what is another's real data, is derived again. After a few
attempts the surrogates of mail addresses, secrets and names get longer, as there are few short ones.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.tables import read_corpus_table, stored

#: Titles that tell a name's gender.
MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
_TITLES = "|".join(MALE_TITLES + FEMALE_TITLES)
#: A title with the degrees after it, which stay.
_TITLE = rf"(?:{_TITLES})(?:\.\h*|\h+)(?:(?:Dr|Prof|Rev|Hon|Ing|Dipl)(?:\.[\h-]*|\h+))*"
_PARTICLES = r"(?:(?:v[ao]n(?:\h+de[nrm]?)?|de(?:\h+l[ao]s?)?|del|della|d[aiou]|dos|bin|ibn|te[nr]|zu|y)\h+|[ae]l[\h-])*"
#: Letters with inner capitals and apostrophes, but without the ending of a genitive.
_LETTERS = r"(?:\p{L}['’](?=\p{L}{2}))?\p{L}[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]++)*+"
_CAPITAL = r"(?=(?:\p{Ll}['’])?\p{Lu})"
_NAME_WORD = rf"(?!(?:{_TITLES})(?:\.|\h)\h*\p{{Lu}}){_CAPITAL}{_LETTERS}(?:[-‐‑]{_LETTERS})*+"
_INITIAL_DOT = r"(?<=(?<!\p{L})\p{Lu})\."
_NAME = rf"{_PARTICLES}{_NAME_WORD}(?:(?:\h+|{_INITIAL_DOT}[\h-]*){_PARTICLES}{_NAME_WORD})*"
#: What is replaced in a name without its title: capitalised words, and those after a hyphen.
_REPLACED = rf"(?<![\p{{L}}\p{{M}}'’])(?:{_CAPITAL}|(?<=[-‐‑])){_LETTERS}"
#: A word of a name as it is compared with others.
_PLAIN_WORD = r"^[\p{L}\p{M}&&[^\p{Lu}]]+$"
#: Phone numbers as they are written within a country: with an area code in brackets, in groups of 3, 3 and 4, or from a zero on.
_NATIONAL = (r"(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\(0\d{1,4}\)[ -]?\d{3,4}[ -]?\d{3,5}"
             r"|0[1-9](?:[ .-]\d{2}){4}|0[1-9] \d{4} \d{4}|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,5})(?![ .,/-]?\d)")
_SECRET_WORD = r"(?i:key|token|secret|password|passwd|passphrase|passwort|pwd|bearer)"
#: Tokens of letters and digits, or of letters that change case often: from 8 characters after a sign, else from 16.
_TOKEN = (r"(?<![A-Za-z0-9+/_-])(?=[!-~]{8})(?=[!-~]*[A-Za-z])(?=[!-~]*\d|(?:[A-Z]*+[a-z]++(?=[A-Z])){4})"
          rf"(?:(?<={_SECRET_WORD}[\"'`]?\s{{0,3}}[:=]{{1,2}}\s{{0,3}}[\"'`]?)|(?=[!-~]{{16}})(?<={_SECRET_WORD}\s{{1,3}}(?:is\s)?[\"'`]?))"
          r"[A-Za-z0-9+/_.~!@#$%^*=-]{7,}(?<![.!])")
#: Digits that tell one number from another: not the 00 of a country code, nor the (0) after it.
_DIGIT = r"(?!^00[1-9])(?<!^0(?=0[1-9]))(?!(?<=\()0\))[0-9]"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9_%+-])[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?:\+|(?=00[1-9])(?<![\d.,+-])00)\d{1,3}[ .-]?(?:\(0\) ?)?(?:\(?\d{2,4}\)?(?:[ .-]?\d{3,4}){2}|\d(?:[ .-]?\d{2}){4})(?!\d)"
             rf"|(?=[(\d])(?<![\w+])(?<!\d[.,/-]){_NATIONAL}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])",
    "name": rf"(?<!\p{{L}}){_TITLE}{_NAME}",
}
ANY = "|".join([_TOKEN, *PATTERNS.values()])
MAX_ROUNDS = 50
KEY_CONF = "spark.tagweave.surrogateKey"
#: Attempts at an IP address in the private network 10.0.0.0/8, before the whole address space is used.
PRIVATE_ATTEMPTS = 3
#: Attempts at a mail address, secret or name as long as the usual ones, before characters are added.
SHORT_ATTEMPTS = 3
#: A masked secret, such as a row of stars, which tells nothing and stays.
_MASKED = "^[^A-Za-z0-9]+$"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` stands in the plan and is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _kind(entity: Column) -> Column:
    kinds = [F.when(entity.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*kinds, F.when(entity.rlike(_PLAIN_WORD), "name"), F.when(entity.rlike("^[0-9]+$"), "phone"), F.lit("secret"))


def _check_sum(digits: Column, doubled: int) -> Column:
    """Sum of a card number's digits, every second one doubled, modulo 10; the last digit is doubled if ``doubled`` is 0."""
    weighed = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == doubled, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10


def _digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), F.lit(0))


def is_other_number(entity: Column, kind: Column) -> Column:
    """Whether what looks like a card number has a wrong check digit, and so is none."""
    return (kind == "card") & (_check_sum(_digits(entity).cast("array<int>"), 1) != 0)


def _plain_word(word: Column) -> Column:
    return F.lower(F.regexp_replace(word, "['’]", ""))


def _identity(entity: Column, kind: Column) -> Column:
    """What an entity other than a name means: the digits of a number, or else the text in lower case where case does not count.

    A phone number that is as long as a card number keeps a plus sign, so that its identity is not taken for a card number.
    """
    digits = F.array_join(F.regexp_extract_all(entity, F.lit(_DIGIT), F.lit(0)), "")
    long_phone = (kind == "phone") & digits.rlike(f"^(?:{PATTERNS['card']})$")
    return (F.when(long_phone, F.concat(F.lit("+"), digits)).when(kind.isin("phone", "card"), digits)
            .when((kind == "secret") & ~entity.rlike("^[0-9A-Fa-f]+$"), entity).otherwise(F.lower(entity)))


def identities(entity: Column) -> Column:
    """Who or what an entity means, however it is spelt: the words of a name, or else one string.

    Nothing, if it only looks like a card number or is a masked secret.
    """
    words = F.regexp_extract_all(F.regexp_replace(entity, f"^{_TITLE}", ""), F.lit(_REPLACED), F.lit(0))
    return _once(_kind(entity), lambda kind: (
        F.when(kind == "name", F.transform(words, _plain_word))
        .when(is_other_number(entity, kind) | ((kind == "secret") & entity.rlike(_MASKED)), F.array().cast("array<string>")).otherwise(F.array(_identity(entity, kind)))))


def _refilled(text: Column, pattern: str, new: Column) -> Column:
    """``text`` with its matches of ``pattern`` replaced by the items of ``new``, one after the other."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda before, item: F.concat(
        before, F.coalesce(item, F.lit("")))), "")


def _draw(digest: Column, i: Column | int, letters: str) -> Column:
    """One of up to 16 ``letters``, by the ``i``-th of the digest's 64 hex digits."""
    at = (i if isinstance(i, Column) else F.lit(i)) % 64 + 1
    number = F.instr(F.lit("0123456789abcdef"), F.substr(digest, at, F.lit(1)))
    return F.substr(F.lit(letters), (number - 1) % len(letters) + 1, F.lit(1))


def _if_crowded(attempt: Column, *more: Column) -> Column:
    """``more`` characters once the short surrogates were tried."""
    return F.when(attempt >= SHORT_ATTEMPTS, F.concat(*more)).otherwise("")


def _name_word(word: Column, attempt: Column, key: str, female: Column) -> Column:
    def spelt(digest: Column, first: str, vowels: str, rest: str, end: Column) -> Column:
        return F.concat(
            _draw(digest, 0, first), _draw(digest, 1, vowels),
            *[_draw(digest, i, rest if i % 2 == 0 else vowels) for i in range(2, 8)],
            _if_crowded(attempt, *[_draw(digest, i, rest if i % 2 == 0 else vowels) for i in range(8, 16)]), end)

    new = _once(_digest(_plain_word(word), attempt, key), lambda digest: (
        F.when(word.rlike(r"\p{IsCyrillic}$"), spelt(digest, "БВГДЗКЛМНПРСТФ", "аеиоу", "бвгдзклмнпрст", F.when(
            female, "на").otherwise("н"))).otherwise(spelt(digest, "BCDFGHJKLMNPRSTV", "aeiou", "bcdfglmnprstvz", F.when(
                female, "na").otherwise("n")))))
    return _once(new, lambda name: F.when(word.rlike(r"^\p{Lu}['’\p{Lu}]+$"), F.upper(name)).otherwise(name))


def _digest(identity: Column, attempt: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), identity), 256)


def surrogate(entity: Column, attempt: Column | Callable[[Column], Column], key: str) -> Column:
    """The surrogate of an entity; another one for each ``attempt``, which may depend on the identity.

    A card number's has a right check digit; a number with a wrong one stays.
    Title, signs and case do not count for who is meant, but are kept: case character by
    character, or in names word by word. An initial becomes a whole word, as there are too few letters.
    """
    attempt_of = (lambda identity: attempt) if isinstance(attempt, Column) else attempt

    def drawn(kind: Column) -> Column:
        return _once(_identity(entity, kind), lambda identity: _once(attempt_of(identity), lambda tried: _once(
            _digest(identity, tried, key), lambda digest: _drawn(entity, kind, tried, digest))))

    return _once(_kind(entity), lambda kind: F.when(kind == "name", _name(entity, attempt_of, key)).otherwise(drawn(kind)))


def _name(entity: Column, attempt_of: Callable[[Column], Column], key: str) -> Column:
    """The surrogate of a name with its title, or of a single word of one."""
    title = F.regexp_extract(entity, f"^({_TITLE})", 1)
    female = F.regexp_extract(entity, r"^(\p{L}+)", 1).isin(*FEMALE_TITLES)
    words = F.regexp_replace(F.substr(entity, F.length(title) + 1), rf"{_INITIAL_DOT}\h*", " ")
    new_words = F.transform(F.regexp_extract_all(words, F.lit(_REPLACED), F.lit(0)),
                            lambda word: _name_word(word, attempt_of(_plain_word(word)), key, female))
    return (F.when(entity.rlike(_PLAIN_WORD), _name_word(entity, attempt_of(entity), key, F.lit(False)))
            .otherwise(F.concat(title, _refilled(words, _REPLACED, new_words))))


def _drawn(entity: Column, kind: Column, attempt: Column, digest: Column) -> Column:
    """The surrogate of an entity other than a name, its characters drawn from ``digest``."""
    def like(letters: str) -> Column:
        return F.array_join(F.transform(F.split(entity, ""), lambda c, i: (
            F.when(c.rlike("[0-9]"), _draw(digest, i, "0123456789"))
            .when(c.rlike("[a-z]"), _draw(digest, i, letters))
            .when(c.rlike("[A-Z]"), _draw(digest, i, letters.upper())).otherwise(c))), "")

    more = _if_crowded(attempt, *[_draw(digest, i, "0123456789") for i in range(52, 64)])
    octet = lambda i: F.conv(F.substr(digest, F.lit(i), F.lit(2)), 16, 10)
    first_octet = F.when(attempt < PRIVATE_ATTEMPTS, F.lit("10")).otherwise(octet(7))
    number = _refilled(entity, _DIGIT, F.transform(F.regexp_extract_all(entity, F.lit(_DIGIT), F.lit(0)),
                                                   lambda _, i: _draw(digest, i, "0123456789")))
    body = F.slice(F.transform(_digits(entity), lambda _, i: _draw(digest, i, "0123456789")), F.lit(1), F.size(_digits(entity)) - 1)
    check = (10 - _check_sum(body.cast("array<int>"), 0)) % 10
    card = F.when(is_other_number(entity, kind), entity).otherwise(
        _refilled(entity, "[0-9]", F.concat(body, F.array(check.cast("string")))))
    # The last part of a mail address says what it is an address of, and stays.
    ending = F.regexp_extract(entity, r"(\.[A-Za-z0-9-]+)$", 1)
    mail = F.concat(more, F.substr(like("abcdefghijklmnop"), F.lit(1), F.length(entity) - F.length(ending)), ending)
    return (F.when(kind == "email", mail).when(kind == "phone", number).when(kind == "card", card)
            .when(kind == "ip", F.concat_ws(".", first_octet, octet(1), octet(3), octet(5)))
            .when(entity.rlike(_MASKED), entity).otherwise(F.concat(like("abcdef"), more)))


def derive_again(entities: DataFrame, key: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``entity`` and ``attempt`` of the entities that need more than the first surrogate.

    ``entities`` has each entity once, as ``identities`` gives it. Of several with one
    surrogate the first keeps it.
    """
    tried = entities.withColumn("attempt", F.lit(0))
    for _ in range(max_rounds):
        tried = stored(tried.withColumn("given", surrogate(F.col("entity"), F.col("attempt"), key)))
        taken = (tried.groupBy(F.lower("given").alias("taken")).agg(F.count(F.lit(1)).alias("n"), F.min("entity").alias("first"))
                 .where("n > 1").select("taken", "first"))
        # Surrogates of names are compared in their male form; the female one has a letter more.
        male = F.regexp_replace(F.lower("entity"), r"^([\p{L}\p{M}]+[nн])[aа]$", "$1")
        real = tried.select(F.explode(F.array(F.lower("entity"), male)).alias("taken"), F.lit(None).cast("string").alias("first"))
        real = real.join(tried.select(F.lower("given").alias("taken")).distinct(), "taken", "left_semi")
        clashes = stored(taken.unionByName(real).groupBy("taken").agg(
            F.when(F.count("*") == F.count("first"), F.min("first")).alias("first")))
        if clashes.isEmpty():
            return tried.where("attempt > 0").select("entity", "attempt")
        clash = F.col("taken").isNotNull() & ~F.col("entity").eqNullSafe(F.col("first"))
        tried = (tried.join(clashes, F.lower("given") == F.col("taken"), "left")
                 .select("entity", (F.col("attempt") + clash.cast("int")).alias("attempt")))
    raise RuntimeError(f"surrogates still clash after {max_rounds} rounds")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; every other column and row stays as it is.

    Null texts stay null. Two entities never get the same surrogate, and none gets the
    real data of another. Whoever has ``key`` can test a guess, so keep it secret.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    meant = F.array_distinct(F.flatten(F.transform(F.array_distinct(found), identities)))
    # Texts are told apart by a hash. Two that share one also share their entities, which changes nothing.
    hits = stored(docs.select(F.xxhash64("text").alias("_hash"), F.explode_outer(meant).alias("entity"))
                  .where("entity IS NOT NULL"))
    again = derive_again(hits.select("entity").distinct(), key)
    # Few texts, if any, hold an entity whose first surrogate was taken.
    attempts = stored(hits.join(again, "entity").distinct().groupBy("_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_attempts")))

    def new(entity: Column) -> Column:
        return surrogate(entity, lambda identity: F.coalesce(F.try_element_at("_attempts", identity), F.lit(0)), key)

    between = F.split("text", ANY, -1)
    text = F.concat(F.array_join(F.zip_with(F.transform(found, new), F.slice(between, F.lit(1), F.size(found)),
                                            lambda entity, before: F.concat(before, entity)), ""),
                    F.element_at(between, -1))
    changed = F.when(F.col("text").rlike(ANY), text).otherwise(F.col("text"))
    return (docs.join(attempts, F.xxhash64(docs["text"]) == F.col("_hash"), "left")
            .select(*[changed.alias(c) if c.lower() == "text" else docs[c] for c in docs.columns]))


def surrogate_key(spark: SparkSession) -> str:
    """The setting ``spark.tagweave.surrogateKey``. Without it every run draws a key of its own,
    so that its surrogates differ from those of other runs."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(16)


def personal_data_job(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, with surrogates for personal data."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key or surrogate_key(spark))

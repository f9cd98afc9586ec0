"""Surrogates for personal data: every detected value is replaced by a made-up one of the same kind.

Detected are e-mail and IP addresses, bank account (IBAN), payment card,
social security and telephone numbers, access keys and hexadecimal secrets,
and names: up to three that follow a title, common given names before a
surname, and the repeats of both without a title in the same text.  A surrogate is
drawn from a keyed hash, so the same value always gets the same surrogate
(however it is punctuated or capitalised), and nobody can compute it without
the key.  Numbers keep their punctuation and have valid check digits,
addresses stay addresses that reach nobody, names keep their script, and
first names their gender.

Two values never share a surrogate, and no surrogate equals a value that
occurs: values that clash draw again until none does, and get longer
surrogates where the short ones run out.  Everything is built
from SQL functions; only texts that hold a detected value are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.llm.quality import computed_once
from shopflow.session import job_folder

MALE = "Mr|Herr|Monsieur|Señor|господин|κύριος"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|госпожа|κυρία"
NEUTRAL = "Dr|Prof|Doctor|Professor|Doktor|Docteur|[Дд]октор|[Пп]рофессор|[Δδ]ρ|[Κκ]αθηγητής"
#: Given names that tell a name without a title, if a surname follows.
MALE_NAMES = ("James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Anthony|Steven|Paul|Andrew|Kevin|Brian|George|Edward|Peter"
              "|Hans|Klaus|Jürgen|Stefan|Wolfgang|Jean|Pierre|Michel|François|José|Juan|Carlos|Luis|Иван|Сергей|Александр|Дмитрий|Γιώργος|Δημήτρης")
FEMALE_NAMES = ("Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Nancy|Lisa|Anna|Emily|Laura"
                "|Ursula|Monika|Petra|Sabine|Marie|Isabelle|Nathalie|María|Carmen|Lucía|Анна|Ольга|Елена|Наталья|Μαρία|Ελένη")
_TITLE = rf"(?<![\p{{L}}])(?:{MALE}|{FEMALE}|{NEUTRAL})\.?\s"
_GIVEN = rf"(?<![\p{{L}}])(?:{MALE_NAMES}|{FEMALE_NAMES})"
_NAME = rf"(?!{_TITLE})\p{{Lu}}(?:\p{{L}}++|(?=['’]\p{{Lu}}))(?:['’-]\p{{Lu}}\p{{L}}++)*+"
#: A first name or initial between a title and a surname; what looks back needs a longest length.
_EARLIER = r"\p{Lu}(?:\.|[\p{L}'’-]{1,40})\s"
_YEARS = r"(?:1[89]|20)\d\d[ -](?:1[89]|20)\d\d(?!\d)"
_IBAN = r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){1,6} ?\d{1,4}"
_KEY = r"(?:A[KS]IA[A-Z0-9]{16}|(?=[A-Z]*+\d)(?=\d*+[A-Z])[A-Z0-9]{20,}+)"
#: Alternatives in order of precedence.  Each group first looks at one letter, as most places in a text start nothing.
ENTITY = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    r"(?=[\dA-Fa-f])(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*+\d)(?:(?:[\dA-Fa-f]{1,4}:){7}[\dA-Fa-f]{1,4}|[\dA-Fa-f]{3,4}(?::[\dA-Fa-f]{1,4}){0,5}::(?:[\dA-Fa-f]{1,4}(?::[\dA-Fa-f]{1,4}){0,5})?)(?![\p{L}\p{N}:])",
    r"(?=\d)(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    r"(?=[\da-f])(?<![A-Za-z0-9])(?=[a-f]*+\d)[0-9a-f]{32,}+(?![A-Za-z0-9])",
    r"(?=[\d+(])(?<![\p{L}\d])(?!" + _YEARS + r")(?:" + "|".join((
        r"\d(?:[ -]?\d){12,18}", r"\d{3}-\d\d-\d{4}", r"[2-9]\d{9}", r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}", r"\+\d(?:[ .-]?\d){7,14}")) + r")(?![\p{L}\d])",
    rf"(?=[A-Z\d])(?<![\p{{L}}\d])(?:{_IBAN}|{_KEY})(?![\p{{L}}\d])",
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_GIVEN}(?=\s(?:{_EARLIER})?{_NAME})|(?<={_TITLE}){_NAME}|(?<=(?:{_TITLE}|{_GIVEN}\s){_EARLIER}){_NAME}|(?<={_GIVEN}\s){_NAME}|(?<={_TITLE}{_EARLIER}{_EARLIER}){_NAME})",
))
#: What a text with any entity holds; much cheaper than ENTITY.
HINT = rf"[0-9@]|A[KS]IA[A-Z]{{16}}|{_TITLE}|{_GIVEN}\s\p{{Lu}}"
_LATIN, _CYRILLIC, _GREEK = "abdegiklmnoprstu", "абдегиклмнопрсту", "αβδεγικλμνοπρστυ"
MAX_DRAWS = 50


def _with_repeats(names: Column) -> Column:
    """ENTITY, and the text's ``names`` wherever they stand as whole words with a capital."""
    repeats = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?=\p{Lu})(?iu:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, repeats).otherwise(F.lit(ENTITY))


def _kind(match: Column, before: Column, behind: Column) -> Column:
    """``behind`` is what follows up to the next entity: a lone space between two names makes the first a first name."""
    gendered = lambda titles, names: before.rlike(rf"(?<!\p{{L}})(?:{titles})\.?\s(?:(?:{NEUTRAL})\.?\s)*$") | match.rlike(f"^(?:{names})$")
    male, female = gendered(MALE, MALE_NAMES), gendered(FEMALE, FEMALE_NAMES)
    return (F.when(match.contains("@"), "email").when(match.contains(":"), "ip6").when(match.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ip").when(match.rlike("^[0-9a-f]{32,}$"), "secret")
            .when(match.rlike(f"^{_IBAN}$"), "account").when(match.rlike(f"^{_KEY}$"), "key").when(match.rlike(r"\d"), "number")
            .when(male & (behind == " "), "male").when(female & (behind == " "), "female").otherwise("surname"))


def _is_name(match: Column) -> Column:
    return ~match.rlike("[0-9@]|^A[KS]IA[A-Z]{16}$")


def _identity(kind: Column, match: Column) -> Column:
    return F.when(kind == "number", F.regexp_replace(match, r"\D", "")).when(kind == "account", F.replace(match, F.lit(" "), F.lit(""))).when(kind == "key", match).otherwise(F.lower(match))


def _with_luhn_digit(digits: Column) -> Column:
    """``digits`` with the last one replaced by the check digit of payment cards."""
    others = F.split(F.reverse(F.substring(digits, F.lit(1), F.length(digits) - 1)), "")
    doubled = F.transform(others, lambda d, i: d.cast("int") * (2 - i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda n, d: n + d - F.when(d > 9, 9).otherwise(0))
    return F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), ((10 - total % 10) % 10).cast("string"))


def _with_iban_digits(country: Column, account: Column) -> Column:
    """An account number behind its country and the two check digits (98 less the remainder by 97, letters counting from 10)."""
    value = lambda c: F.when(c.rlike(r"\d"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), lambda n, c: (n * F.when(c.rlike(r"\d"), 10).otherwise(100) + value(c)) % 97)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def _drawn(key: str) -> Column:
    """The surrogate identity for the columns kind, value and draw."""
    stream = F.sha2(F.concat_ws("\x1f", F.sha2(F.lit(key), 256), "kind", "value", F.col("draw").cast("string")), 512)
    longer = F.floor(F.col("draw") / 5).cast("int")  # values that keep clashing get longer surrogates
    byte = lambda i: F.conv(F.substring(stream, 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")
    letter = lambda base, n, i: F.char(F.lit(base) + byte(i) % n)
    scrambled = lambda text, letters, base=97: F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike(r"\d"), (byte(i) % 10).cast("string")).when(c.rlike(r"\p{L}"), letter(base, letters, i)).otherwise(c)), "")
    email = F.concat(scrambled(F.substring_index("value", "@", 1), 26), F.lit("@"), *[letter(97, 26, F.lit(i)) for i in range(56, 64)], F.lit(".example.com"))
    reserved = F.concat_ws(".", (byte(F.lit(0)) % 15 + 240).cast("string"), *[byte(F.lit(i)).cast("string") for i in (1, 2, 3)])
    documentation = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(stream, 4 * i + 1, 4) for i in range(6)])
    number = scrambled(F.concat("value", F.repeat(F.lit("0"), longer)), 26)
    account = _with_iban_digits(F.substring("value", 1, 2), scrambled(F.substring(F.col("value"), F.lit(5), F.length("value")), 26, 65))
    syllables = F.concat(*[F.concat(F.substring(F.lit("bdgklmnprst"), byte(F.lit(i)) % 11 + 1, F.lit(1)), F.substring(F.lit("aeiou"), byte(F.lit(i + 1)) % 5 + 1, F.lit(1))) for i in range(0, 28, 2)])
    name = F.concat(F.substring(syllables, F.lit(1), 8 + 2 * longer), F.when(F.col("kind") == "male", "s").when(F.col("kind") == "female", "na").otherwise("nt"))
    scripted = F.when(F.col("value").rlike(r"^\p{IsCyrillic}"), F.translate(name, _LATIN, _CYRILLIC)).when(F.col("value").rlike(r"^\p{IsGreek}"), F.translate(name, _LATIN, _GREEK)).otherwise(name)
    return (F.when(F.col("kind") == "email", email).when(F.col("kind") == "ip", reserved).when(F.col("kind") == "ip6", documentation).when(F.col("kind") == "secret", scrambled(F.col("value"), 6))
            .when(F.col("kind") == "key", scrambled(F.col("value"), 26, 65)).when(F.col("kind") == "account", account)
            .when(F.col("kind") == "number", F.when(F.length("value") >= 13, _with_luhn_digit(number)).otherwise(number)).otherwise(scripted))


def draw(values: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each distinct (kind, value): values whose surrogate is taken or occurs draw again."""
    folder = job_folder(values.sparkSession, "surrogates")
    values.select("kind", "value").distinct().withColumn("draw", F.lit(0)).write.parquet(f"{folder}/0")
    for turn in range(1, MAX_DRAWS):
        now = values.sparkSession.read.parquet(f"{folder}/{turn - 1}").withColumn("surrogate", _drawn(key))
        originals = now.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("occurs"))
        taken = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("draw", "value")) > 1
        judged = now.join(originals, ["kind", "surrogate"], "left").withColumn("clash", taken | F.col("occurs").isNotNull())
        if judged.filter("clash").isEmpty():
            return now.drop("draw")
        judged.select("kind", "value", (F.col("draw") + F.col("clash").cast("int")).alias("draw")).write.parquet(f"{folder}/{turn}")
    raise RuntimeError("more values of a kind than surrogates")


def _in_format(match: Column, surrogate: Column, kind: Column) -> Column:
    """The surrogate written as the match was: digits between the same marks, capitals where it had them."""
    filled = F.aggregate(F.split(match, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), lambda a, c: F.when(
        c.rlike("[A-Z0-9]"), F.struct(F.concat(a["out"], F.substring(surrogate, a["at"], F.lit(1))).alias("out"), (a["at"] + 1).alias("at"))).otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["at"].alias("at"))), lambda a: F.concat(a["out"], F.substring(surrogate, a["at"], F.length(surrogate))))
    return F.when(kind.isin("number", "account"), filled).when(kind.isin("male", "female", "surname"), F.when(match == F.upper(match), F.upper(surrogate)).otherwise(F.initcap(surrogate))).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with every detected value in ``text`` replaced; ``count`` names a column to add for how many there were.

    Null and empty texts stay as they are, rows that repeat are each
    rewritten alike, and all other columns pass through whatever their names.
    """
    column = lambda c: F.col(f"row.`{c}`")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    hinted = F.coalesce(column(text).rlike(HINT), F.lit(False))
    digest = F.sha2(column(text), 256)
    matches = lambda source, pattern: F.regexp_extract_all(source, pattern, F.lit(0))
    found = rows.filter(hinted).select(digest.alias("digest"), column(text).alias("text"), computed_once(matches(column(text), F.lit(ENTITY))).alias("matches")).filter(F.size("matches") > 0)
    found = found.withColumn("names", computed_once(F.array_distinct(F.filter("matches", _is_name))))
    pattern = _with_repeats(F.col("names"))
    every_match = F.when(F.size("names") > 0, matches(F.col("text"), pattern)).otherwise(F.col("matches"))
    found = found.select("digest", computed_once(F.split("text", pattern, -1)).alias("pieces"), computed_once(every_match).alias("matches"))
    kinds = F.transform("matches", lambda m, i: F.struct(i.alias("position"), m.alias("match"), _kind(m, F.get("pieces", i), F.get("pieces", i + 1)).alias("kind")))
    found = found.select("digest", computed_once(kinds).alias("kinds")).withColumn("first_names", computed_once(F.filter("kinds", lambda k: k["kind"].isin("male", "female"))))
    # a first name said again without its title or surname is still that name
    known = lambda k: F.get(F.filter("first_names", lambda f: F.lower(f["match"]) == F.lower(k["match"])), F.lit(0))["kind"]
    kinds = F.transform("kinds", lambda k: F.struct(k["position"].alias("position"), k["match"].alias("match"), F.when(k["kind"] == "surname", F.coalesce(known(k), k["kind"])).otherwise(k["kind"]).alias("kind")))
    folder = job_folder(docs.sparkSession, "mentions")
    found.select("digest", F.inline(kinds)).withColumn("value", _identity(F.col("kind"), F.col("match"))).write.parquet(folder)
    mentions = docs.sparkSession.read.parquet(folder)
    renamed = mentions.distinct().join(draw(mentions, key), ["kind", "value"]).select("digest", "position", F.when(F.col("kind").isin("male", "female", "surname"), F.col("match")).alias("name"), _in_format(F.col("match"), F.col("surrogate"), F.col("kind")).alias("new"))
    by_text = renamed.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("position", "new"))).alias("new"), F.collect_set("name").alias("names"))
    joined = rows.filter(hinted).withColumn("digest", digest).join(by_text, "digest", "left")
    rebuilt = F.array_join(F.zip_with(F.split(column(text), _with_repeats(F.col("names")), -1), F.col("new"), lambda p, n: F.concat(p, F.coalesce(n["new"], F.lit("")))), "")
    changed = joined.select("row", F.when(F.col("new").isNotNull(), rebuilt).otherwise(column(text)).alias("new_text"), F.coalesce(F.size("new"), F.lit(0)).alias("n"))
    every = changed.unionAll(rows.filter(~hinted).select("row", column(text).alias("new_text"), F.lit(0).alias("n")))
    out = [F.col("new_text").alias(c) if c == text else column(c).alias(c) for c in docs.columns]
    return every.select(*out, *([F.greatest("n", F.lit(0)).alias(count)] if count else []))

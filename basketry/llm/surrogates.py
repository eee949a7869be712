"""Replacing personal data by surrogates that keep texts usable.

Every e-mail address, phone number, card number, IP address and titled name is replaced by an invented one of the same
kind and format: digits stay where digits were, numbers keep their country code and cards a valid check digit, names keep
their title's gender and their script. Surrogates follow from a secret key, so one entity has one surrogate in every
document, however a number is spaced. Names are replaced word by word: "Mrs. Miller" stays recognisable as "Mrs. Anna
MILLER", and a full name that has a title somewhere in a document is also replaced where it stands without one there.
Surrogates that meet another one or a real entity are drawn again, so different people stay different; only these depend
on what else the table holds. All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import read_table
from basketry.sources.sinks import write_table

# Titles that tell a person's gender, in English, German, French, Spanish and Russian.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Mlle|Sra|Señora|Госпожа|госпожа"
MALE_TITLES = "Mr|Herr|Herrn|Monsieur|Sr|Señor|Господин|господин"
# Titles that leave the gender open.
OPEN_TITLES = "Dr|Prof"
TITLES = rf"(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|{OPEN_TITLES})\.? )"
NAME_WORD = r"\p{Lu}(?:\p{L}|['’-](?=\p{L}))++"
# Country codes of one and two digits; all others have three. A leading 0 is no country code but stays, too.
COUNTRY = r"^(?:[017]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Phone numbers without a country code: not within a longer row of numbers, and either 3-3-4 digits or an area code with a
# leading 0 and 9 to 12 digits in all. Dates are none.
NATIONAL = r"(?<![\w+])(?<!\d[ .-])"
TRUNK = r"(?!\d\d[./-]\d\d[./-]\d{4})(?=\(?\d(?:[ ()/.-]{0,2}\d){8,11}(?![ .-]?\d))(?:\(0\d{1,4}\) ?|0\d{1,4}[ /.-])\d{2,8}(?:[ .-]\d{2,5}){0,4}"
KINDS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "name": rf"(?<!\p{{L}}){TITLES}++{NAME_WORD}(?: {NAME_WORD}){{0,2}}+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{3}\) ?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
             rf"|{NATIONAL}(?:(?:1[ .-])?[2-9]\d\d[ .-]\d{{3}}[ .-]\d{{4}}|{TRUNK})(?![ .-]?\d)",
    "card": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
}
ANY = "|".join(KINDS.values())
# Invented names are put together from these, by gender and script.
GIVEN = {("f", "latin"): ["Anna", "Clara", "Elena", "Greta", "Irene", "Laura", "Nadia", "Sofia"],
         ("m", "latin"): ["Adrian", "Bruno", "David", "Felix", "Hugo", "Martin", "Oscar", "Simon"],
         ("f", "cyrillic"): ["Анна", "Вера", "Дарья", "Ирина", "Лидия", "Мария", "Ольга", "Софья"],
         ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Денис", "Игорь", "Максим", "Павел", "Фёдор"]}
SYLLABLES = {"latin": ["bal", "cor", "den", "fal", "gar", "hol", "kem", "lin", "mar", "nor", "pel", "ros", "sel", "tam", "vor", "wen"],
             "cyrillic": ["бал", "вор", "гар", "ден", "жил", "зор", "кем", "лин", "мар", "нор", "пел", "рос", "сел", "там", "фал", "хол"]}


def kind_of(form: Column) -> Column:
    numbers = reduce(lambda c, k: c.when(form.rlike(f"^(?:{KINDS[k]})$"), k), ["ip", "phone", "card"], F.when(form.contains("@"), "email"))
    return numbers.otherwise("name")


def bare_name(form: Column) -> Column:
    return F.regexp_replace(form, f"^{TITLES}+", "")


def titled_gender(form: Column) -> Column:
    """F or M by title; null for other titles and none."""
    return (F.when(form.rlike(rf"^{TITLES}*(?:{FEMALE_TITLES})[. ]"), "F").when(form.rlike(rf"^{TITLES}*(?:{MALE_TITLES})[. ]"), "M"))


def tagged_forms(text: Column) -> Column:
    """What to replace in ``text``, in order: each form behind its person's gender (F, M, or U for unknown and for numbers)."""
    titled = F.regexp_extract_all(text, F.lit(KINDS["name"]), F.lit(0))

    def names_of(gender: str) -> Column:
        return F.transform(F.filter(titled, lambda t: titled_gender(t) == gender), bare_name)

    def tag(form: Column) -> Column:
        known = F.when(F.array_contains(names_of("F"), bare_name(form)), "F").when(F.array_contains(names_of("M"), bare_name(form)), "M")
        gender = F.when(form.rlike(r"^\p{L}[^@]*$"), F.coalesce(titled_gender(form), known))
        return F.concat(F.coalesce(gender, F.lit("U")), form)

    return F.transform(F.regexp_extract_all(text, pattern_of(text), F.lit(0)), tag)


def pattern_of(text: Column) -> Column:
    """A pattern for all personal data in ``text``; the full names that it gives with a title count without one, too."""
    names = F.transform(F.regexp_extract_all(text, F.lit(KINDS["name"]), F.lit(0)), bare_name)
    full = F.array_distinct(F.filter(names, lambda n: n.contains(" ")))
    # Names hold letters, spaces, hyphens and apostrophes only, so they need no quoting.
    return F.when(F.size(full) > 0, F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})(?=\p{{Lu}})(?:"), F.array_join(full, "|"), F.lit(r")(?!\p{L})"))).otherwise(ANY)


def parts_of(kind: Column, gender: Column, form: Column) -> Column:
    """The entities in a form: each word of a name, or the number or address as a whole.

    All spellings of an entity share its identity: digits with the country code, the address in lower case, or the word in
    lower case behind s for surnames and the gender for given names.
    """
    words = F.split(bare_name(form), " ")
    name = F.transform(words, lambda w, i: F.concat(F.when(i == F.size(words) - 1, "s").otherwise(gender), F.lower(w)))
    digits = F.regexp_replace(form, r"\D", "")
    # Ten digits without a leading 0 are a North American number.
    home = (kind == "phone") & (F.length(digits) == 10) & ~form.startswith("+") & ~digits.startswith("0")
    return F.when(kind == "name", name).otherwise(F.array(
        F.when(kind == "email", F.lower(form)).when(kind == "ip", form).when(home, F.concat(F.lit("1"), digits)).otherwise(digits)))


def surrogate_of(kind: Column, identity: Column, tries: Column, key: str) -> Column:
    """The surrogate of an entity on its ``tries``-th draw."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, tries.cast("string")), 512)

    def number(at: Column | int, below: int) -> Column:
        """A number drawn from the digest's ``at``-th place on."""
        return (F.conv(F.substring(digest, F.pmod(F.lit(at), F.lit(120)) + 1, F.lit(6)), 16, 10).cast("long") % below).cast("int")

    def drawn(text: Column, kept: Column | int) -> Column:
        """``text`` with letters and digits from place ``kept`` on replaced by others."""
        def one(c: Column, i: Column) -> Column:
            letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), number(i, 26) + 1, F.lit(1))
            return F.when(i < kept, c).when(c.rlike("[0-9]"), number(i, 10).cast("string")).when(c.rlike("[a-z]"), letter).otherwise(c)
        return F.array_join(F.transform(F.split(text, ""), one), "")

    def pick(words: list[str], at: int) -> Column:
        return F.element_at(F.array(*map(F.lit, words)), number(at, len(words)) + 1)

    def person(script: str) -> Column:
        # Every further draw makes a name longer, so there are always enough of them.
        def given(gender: str) -> Column:
            return F.array_join(F.transform(F.sequence(F.lit(0), tries), lambda i: F.element_at(
                F.array(*map(F.lit, GIVEN[gender, script])), number(i * 7, 8) + 1)), "-")
        more = F.array_join(F.transform(F.sequence(F.lit(0), tries + 2), lambda i: F.element_at(
            F.array(*map(F.lit, SYLLABLES[script])), number(i * 7 + 9, 16) + 1)), "")
        female = identity.startswith("F") | identity.startswith("U") & (number(40, 2) == 0)
        return F.when(~identity.rlike("^[FMU]"), F.initcap(more)).when(female, given("f")).otherwise(given("m"))

    def card() -> Column:
        """Digits that start like the card's and end in the check digit that card numbers have."""
        body = drawn(F.substring(identity, F.lit(1), F.length(identity) - 1), 1)
        doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(
            i % 2 == 0, c.try_cast("int") * 2 - F.when(c > "4", 9).otherwise(0)).otherwise(c.try_cast("int")))
        total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
        return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))

    mail = F.concat(drawn(F.substring_index(identity, "@", 1), 0), F.lit("@mail"), number(100, 1 << 20).cast("string"), F.lit(".example.net"))
    address = F.concat_ws(".", number(0, 223) + 1, number(8, 256), number(16, 256), number(24, 254) + 1)
    name = F.when(identity.rlike(r"\p{IsCyrillic}"), person("cyrillic")).otherwise(person("latin"))
    return (F.when(kind == "email", mail).when(kind == "ip", address).when(kind == "name", name).when(kind == "card", card())
            .otherwise(drawn(identity, F.length(F.regexp_extract(identity, COUNTRY, 0)))))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (``kind``, ``identity``; distinct) with a ``surrogate`` that no other entity has or is."""
    entities = entities.withColumn("tries", F.lit(0))
    while True:
        entities = write_table(entities.withColumn("surrogate", surrogate_of(F.col("kind"), F.col("identity"), F.col("tries"), key)), "surrogates")
        owners = entities.groupBy("kind", "surrogate").agg(F.min("identity").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
        real = entities.select("kind", F.when(F.col("kind") == "name", F.initcap(F.expr("substring(identity, 2)"))).otherwise(F.col("identity")).alias("surrogate"))
        clashes = (entities.join(owners, ["kind", "surrogate"]).where("identity != owner").select("kind", "identity")
                   .union(entities.join(real, ["kind", "surrogate"], "left_semi").select("kind", "identity")).distinct())
        clashes = write_table(clashes, "surrogate_clashes")
        if clashes.isEmpty():
            return entities.drop("tries")
        entities = entities.drop("surrogate").join(clashes.withColumn("again", F.lit(1)), ["kind", "identity"], "left").select(
            "kind", "identity", (F.col("tries") + F.coalesce("again", F.lit(0))).alias("tries"))


def written_like(form: Column, kind: Column, surrogates: Column) -> Column:
    """``surrogates`` in the format of ``form``: a number's digits go where digits were, a name keeps titles and capitals."""
    surrogate = surrogates[0]
    digits = F.length(F.regexp_replace(form, "[^0-9]", ""))

    def place(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(c.rlike("[0-9]"), F.substring(surrogate, before + F.length(surrogate) - digits, F.lit(1))).otherwise(c)

    words = F.zip_with(F.split(bare_name(form), " "), surrogates, lambda w, new: F.when(w == F.upper(w), F.upper(new)).otherwise(new))
    return (F.when(kind.isin("email", "ip"), surrogate)
            .when(kind == "name", F.concat(F.regexp_extract(form, f"^{TITLES}*", 0), F.array_join(words, " ")))
            .otherwise(F.array_join(F.transform(F.split(form, ""), place), "")))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with surrogates in ``text``, and the number of replaced places, ``n_replaced``.

    Null and empty texts stay as they are, with 0. Without the key, surrogates can't be traced back.
    """
    texts = documents.select("doc_id", "text")
    hit = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    found = write_table(texts.where(hit).withColumn("forms", tagged_forms(F.col("text")))
                        .withColumn("place", F.xxhash64("doc_id", "text")), "personal_data")
    form = F.expr("substring(tag, 2)")
    forms = (found.select(F.explode("forms").alias("tag")).distinct().withColumn("kind", kind_of(form))
             .withColumn("parts", parts_of(F.col("kind"), F.substring("tag", 1, 1), form)))
    forms = write_table(forms, "personal_data_forms")
    parts = forms.select("tag", "kind", F.posexplode("parts").alias("nth", "identity"))
    surrogates = distinct_surrogates(parts.select("kind", "identity").distinct(), key)
    forms = parts.join(surrogates, ["kind", "identity"]).groupBy("tag", "kind").agg(
        F.sort_array(F.collect_list(F.struct("nth", "surrogate"))).alias("found")).select(
        "tag", written_like(form, F.col("kind"), F.col("found.surrogate")).alias("new"))
    # Rows that are equal have the same place and the same replacements.
    known = (found.select("place", F.explode(F.array_distinct("forms")).alias("tag")).distinct().join(forms, "tag")
             .groupBy("place").agg(F.map_from_entries(F.collect_list(F.struct("tag", "new"))).alias("new")))
    between = F.split("text", pattern_of(F.col("text")))
    new = F.concat(F.transform("forms", lambda f: F.element_at("new", f)), F.array(F.lit("")))
    changed = found.join(known, "place").select(
        "doc_id", F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "").alias("text"), F.size("forms").alias("n_replaced"))
    return texts.where(~hit).select("doc_id", "text", F.lit(0).alias("n_replaced")).union(changed)


def private_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document with personal data replaced; pass a secret ``key`` wherever the result leaves the house."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)

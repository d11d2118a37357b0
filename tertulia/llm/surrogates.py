"""Replace personal data by invented values of the same kind and form.

Patterns find e-mail addresses, phone and card numbers, network addresses,
credentials and titled names.  Each distinct value gets one surrogate, drawn
by a keyed hash, for the whole corpus: mentions of one person or number still
agree with each other, and different ones still differ.  Everything runs as
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tertulia.session import new_run_dir
from tertulia.sources.tables import load

# Titles that tell a name's gender, in the Latin and Cyrillic scripts.
MALE_TITLES = ["Mr", "Mister", "Herr", "Herrn", "Señor", "Monsieur", "господин", "г-н"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Mme", "госпожа", "г-жа"]

# Given names by gender and script.
GIVEN_NAMES = {
    "male latin": ["Adam", "Anton", "Bruno", "Carlos", "Daniel", "David", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Lucas",
                   "Marco", "Martin", "Noel", "Oscar", "Paul", "Simon", "Thomas", "Victor"],
    "female latin": ["Alba", "Alice", "Anna", "Bianca", "Carla", "Clara", "Diana", "Elena", "Eva", "Ida", "Irene", "Julia",
                     "Laura", "Lena", "Maria", "Nina", "Olivia", "Rosa", "Sara", "Vera"],
    "male cyrillic": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Максим", "Олег", "Павел", "Роман"],
    "female cyrillic": ["Алла", "Анна", "Вера", "Дарья", "Елена", "Инна", "Мария", "Нина", "Ольга", "Софья"],
}
# Syllables that family names are made of.
SYLLABLES = {
    "latin": ["ba", "bel", "cor", "da", "del", "fa", "gar", "ka", "lin", "lo", "mar", "mo", "na", "per", "ro", "sal", "ta", "tor", "va", "wen"],
    "cyrillic": ["ба", "вол", "го", "дар", "ка", "кор", "ла", "лев", "ма", "мор", "на", "пе", "ро", "сам", "со", "та", "тер", "фа"],
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_ADDRESS = rf"(?<![\p{{N}}.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\p{{N}}]|\.\p{{N}})"
# What may stand between two digits of an international number; a network address after it is not part of it.
_GAP = rf"(?:(?:[ \u00a0./-]?\(|\)[ \u00a0./-]?|[ \u00a0./-])(?!{_ADDRESS}))?"
_TITLE = r"(?:" + "|".join(MALE_TITLES + FEMALE_TITLES) + r")\.?"
# A possessive ending is not part of a name.
_NAME = r"\p{Lu}(?=['’-]?\p{L})\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++){0,9}"
_KEY_WORD = r"""(?i:token|key|secret|password) {0,2}[=:] {0,2}["']?"""
_RUN = r"""[^\s"'`<>&,;:|(){}\[\]]"""
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "address": _ADDRESS,
    "phone": rf"(?<![\p{{L}}\p{{N}}+])\+(?:1(?:{_GAP}\d){{10}}|\d(?:{_GAP}\d){{7,14}})(?!\d)"
             r"|(?<![\p{L}\p{N}+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<![\p{N}.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)",
    "name": rf"(?<![\p{{L}}-]){_TITLE} {_NAME}(?: {_NAME})?",
}
# Without quotes, a credential has a digit and is neither a call nor data of another kind.
PATTERNS["secret"] = (
    rf"""{_KEY_WORD}(?:(?<=["'])[A-Za-z0-9+/_=-]{{12,}}(?=["'])|(?={_RUN}*\d)(?!{_RUN}*[(\[])"""
    rf"""(?!(?:{PATTERNS['email']}|{PATTERNS['address']}|{PATTERNS['phone']})(?![\p{{L}}\p{{N}}]))"""
    rf"""(?:{_RUN}{{12,}}|(?<=(?i:password) {{0,2}}[=:] {{0,2}}["']?){_RUN}{{6,}})(?<![.!?]))"""
)
# Most characters begin nothing but an e-mail address; this first look at a character spares them the other patterns.
_KEY_LETTERS, _NUMBER_SIGNS = "tkspTKSP", r"\d+("
_TITLE_LETTERS = "".join(sorted({title[0] for title in MALE_TITLES + FEMALE_TITLES}))
NOT_EMAIL = (
    rf"(?=[{_KEY_LETTERS}{_NUMBER_SIGNS}{_TITLE_LETTERS}])(?:(?=[{_KEY_LETTERS}]){PATTERNS['secret']}"
    rf"|(?=[{_NUMBER_SIGNS}])(?:{PATTERNS['phone']}|{PATTERNS['address']}|{PATTERNS['card']})"
    rf"|(?=[{_TITLE_LETTERS}]){PATTERNS['name']})"
)
ANY = f"{PATTERNS['email']}|{NOT_EMAIL}"


def _has_personal_data(text: Column) -> Column:
    """Whether ``ANY`` matches; only texts with an at sign are searched for e-mail addresses."""
    return (F.contains(text, F.lit("@")) & text.rlike(PATTERNS["email"])) | text.rlike(NOT_EMAIL)


def _part(kind: Column | None, value: Column) -> Column:
    return F.struct((F.lit(None).cast("string") if kind is None else kind).alias("kind"), value.alias("value"))


def _is_card(digits: Column) -> Column:
    """Whether a number passes the check that card numbers carry."""
    return F.call_function("luhn_check", digits)


def _parts(found: Column) -> Column:
    """A match as parts: those with a kind are replaced, the others stay."""
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    title, words = F.substring_index(found, " ", 1), F.split(found, " ")
    gender = F.when(F.rtrim(title, F.lit(".")).isin(MALE_TITLES), "male ").otherwise("female ")
    script = lambda word: F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gap = _part(None, F.lit(" "))
    second, third = F.get(words, F.lit(1)), F.get(words, F.lit(2))
    name = F.when(
        third.isNull(), F.array(_part(None, title), gap, _part(F.concat(F.lit("family "), script(second)), second))
    ).otherwise(F.array(
        _part(None, title), gap, _part(F.concat(gender, script(second)), second), gap,
        _part(F.concat(F.lit("family "), script(third)), third),
    ))
    digits = F.regexp_replace(found, r"\D", "")
    before = F.regexp_extract(found, f"^{_KEY_WORD}", 0)
    secret = F.array(_part(None, before), _part(F.lit("secret"), F.substr(found, F.length(before) + 1)))
    return (
        F.when(before != "", secret)
        .when(F.contains(found, F.lit("@")), F.array(_part(F.lit("email"), found)))
        .when(whole("address"), F.array(_part(F.lit("address"), found)))
        .when(whole("phone"), F.array(_part(F.lit("phone"), found)))
        .when(found.rlike(r"^\d[\d -]+$") & (F.length(digits) < 20),
              F.array(_part(F.when(_is_card(digits), "card"), found)))
        .otherwise(name)
    )


def _with_mentions(parts: Column) -> Column:
    """Parts of a text in which the names found after a title are parts wherever else they stand as whole words."""
    names = F.filter(parts, lambda part: part["kind"].rlike("latin|cyrillic"))
    # In falling order a longer name comes before one that it begins with.
    words = F.sort_array(F.array_distinct(F.transform(names, lambda part: part["value"])), asc=False)
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    kind = lambda word: F.get(F.filter(names, lambda part: part["value"] == word), F.lit(0))["kind"]

    def split(part: Column) -> Column:
        gaps, mentions = F.split(part["value"], pattern, -1), F.regexp_extract_all(part["value"], pattern, F.lit(0))
        return F.flatten(F.zip_with(gaps, mentions, lambda gap, mention: F.when(
            mention.isNotNull(), F.array(_part(None, gap), _part(kind(mention), mention))
        ).otherwise(F.array(_part(None, gap)))))

    found = F.flatten(F.transform(parts, lambda part: F.when(part["kind"].isNull(), split(part)).otherwise(F.array(part))))
    return F.when(F.size(names) > 0, found).otherwise(parts)


def _same(kind: Column, value: Column) -> Column:
    """What mentions of one thing have in common: digits of a number, letters without case."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", "")).when(kind == "secret", value).otherwise(F.lower(value))


def _number(stream: Column, at: Column | int) -> Column:
    """Four hexadecimal digits of a keyed stream as a number."""
    return F.conv(F.substr(stream, F.lit(at) if isinstance(at, int) else at, F.lit(4)), 16, 10).cast("int")


def _reshaped(value: Column, stream: Column) -> Column:
    """Digits for digits, small letters for small ones, capitals for capitals; the rest stays."""
    def swap(c: Column, i: Column) -> Column:
        n = _number(stream, i % 120 + 1)
        letter = lambda first: F.chr(F.lit(first) + n % 26)
        return (F.when(c.rlike(r"\p{N}"), (n % 10).cast("string")).when(c.rlike(r"\p{Lu}"), letter(65))
                .when(c.rlike(r"\p{L}"), letter(97)).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _draw(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The surrogate that a key, a kind and a value lead to at one attempt."""
    stream = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, F.lit(str(attempt))), 512)
    # A number keeps its leading digits, which name a country or a card's issuer.
    digits = F.concat(F.substring(value, 1, 1), _reshaped(F.expr("substr(same, 2)"), stream))
    body = F.expr("length(same) - 1")
    checked = lambda d: F.concat(F.substr(digits, F.lit(1), body), d.cast("string"))
    card = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), checked), _is_card), F.lit(0))
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(stream, i * 4 + 1) % 256).cast("string"))
    user, top = F.substring_index(value, "@", 1), F.substring_index(value, ".", -1)
    email = F.concat(_reshaped(user, stream), F.lit("@mail"), F.substring(stream, 100, 6), F.lit(".example."), top)
    hexadecimal = F.repeat(stream, 9).substr(F.lit(1), F.length(value))
    secret = F.when(value.rlike("^[0-9a-f]+$"), hexadecimal).when(value.rlike("^[0-9A-F]+$"), F.upper(hexadecimal))
    # Short credentials may run out of others of their length.
    secret = F.concat(F.coalesce(secret, _reshaped(value, stream)), F.substring(stream, 1, max(attempt - 9, 0)))
    result = (
        F.when(kind == "email", email).when(kind == "phone", digits).when(kind == "card", card)
        .when(kind == "address", F.array_join(octets, ".")).when(kind == "secret", secret)
    )
    pick = lambda names, at: F.get(F.array(*map(F.lit, names)), _number(stream, at) % len(names))
    # Later attempts make longer names, so there are always more names than people.
    more = attempt // 2
    for script, syllables in SYLLABLES.items():
        family = F.initcap(F.concat(*(pick(syllables, 5 + 4 * i) for i in range(min(4 + more, 20)))))
        result = result.when(kind == f"family {script}", family)
        for gender in ("male", "female"):
            given = [pick(GIVEN_NAMES[f"{gender} {script}"], 1), *(F.concat(F.lit("-"), F.initcap(pick(syllables, 5 + 4 * i))) for i in range(min(attempt, 20)))]
            result = result.when(kind == f"{gender} {script}", F.concat(*given))
    return result


def assign_surrogates(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """One surrogate for every distinct ``kind, same``; tables are written under ``folder``.

    Two values never share a surrogate, and no surrogate is a value found in
    the corpus.  Whichever fails that check draws again.
    """
    spark = entities.sparkSession
    entities.select("kind", "same").distinct().write.parquet(f"{folder}/entities")
    known = spark.read.parquet(f"{folder}/entities")
    waiting, done, attempt = known, None, 0
    taken = known.select("kind", F.lower("same").alias("surrogate"))
    while True:
        first = F.row_number().over(Window.partitionBy("kind", F.lower("surrogate")).orderBy("same")) == 1
        drawn = waiting.withColumn("surrogate", _draw(F.col("kind"), F.col("same"), key, attempt)).withColumn("first", first)
        clash = taken.withColumn("clash", F.lit(True)).distinct().withColumnRenamed("surrogate", "low")
        drawn = drawn.withColumn("low", F.lower("surrogate")).join(clash, ["kind", "low"], "left")
        path = f"{folder}/attempt-{attempt}"
        drawn.select("kind", "same", "surrogate", (F.col("first") & F.col("clash").isNull()).alias("good")).write.parquet(path)
        drawn = spark.read.parquet(path)
        good, waiting = drawn.where("good").drop("good"), drawn.where(~F.col("good")).select("kind", "same")
        done = good if done is None else done.union(good)
        if waiting.isEmpty():
            return done
        taken = taken.union(good.select("kind", F.lower("surrogate").alias("surrogate")))
        attempt += 1


def _in_form(kind: Column, value: Column, surrogate: Column) -> Column:
    """A number's new digits between the separators that this mention uses."""
    digit = lambda c, i: F.when(
        c.rlike(r"\d"), F.substr(surrogate, F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", "")), F.lit(1))
    ).otherwise(c)
    return F.when(kind.isin("phone", "card"), F.array_join(F.transform(F.split(value, ""), digit), "")).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Put surrogates in place of the personal data in ``text_column``.

    A surrogate keeps the value's kind and form: separators and leading digit
    of a number, a card's check digit, lengths of user names and credentials,
    a name's gender and script.  Long numbers that fail the card check are not
    personal data and stay.  Equal ``key`` and corpus give equal surrogates.

    Returns the columns of ``docs`` with the new text, and ``n_replaced`` (which
    replaces a column of that name).  Texts without a match, null and empty ones
    included, come back unchanged with 0; repeated rows change alike; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "surrogates")
    docs = docs.drop("n_replaced")
    found = F.coalesce(_has_personal_data(F.col(text_column)), F.lit(False))

    # Rows with a match are few.  They are written once, so that their row numbers hold if a task is repeated.
    matches = F.regexp_extract_all(text_column, F.lit(ANY), F.lit(0))
    rows = docs.where(found).select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), matches.alias("matches"), F.split(text_column, ANY, -1).alias("gaps")
    )
    # There is one gap more than matches.
    around = F.zip_with("gaps", "matches", lambda gap, match: F.when(
        match.isNotNull(), F.concat(F.array(_part(None, gap)), _parts(match))
    ).otherwise(F.array(_part(None, gap))))
    rows = rows.select("doc", F.flatten(around).alias("parts"))
    rows.select(F.monotonically_increasing_id().alias("row"), "doc", _with_mentions(F.col("parts")).alias("parts")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    parts = rows.select("row", F.posexplode("parts").alias("at", "part")).select("row", "at", "part.*").where(F.col("kind").isNotNull())
    parts = parts.withColumn("same", _same(F.col("kind"), F.col("value")))
    chosen = assign_surrogates(parts, key, folder)
    new = parts.join(chosen, ["kind", "same"]).select("row", "at", _in_form(F.col("kind"), F.col("value"), F.col("surrogate")).alias("new"))
    new = new.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("at", "new"))).alias("new"))
    text = F.array_join(F.transform("parts", lambda part, at: F.coalesce(F.element_at("new", at), part["value"])), "")
    changed = rows.join(new, "row", "left").select(
        F.col("doc").withField(f"`{text_column}`", text).alias("doc"), F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_replaced")
    )
    return docs.where(~found).withColumn("n_replaced", F.lit(0).cast("long")).unionByName(changed.select("doc.*", "n_replaced"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data; ``spark.tertulia.surrogate.key`` sets the key."""
    key = spark.conf.get("spark.tertulia.surrogate.key", "tertulia")
    return replace_personal_data(load(spark, data_dir, "documents"), key)

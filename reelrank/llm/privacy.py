"""Replace personal data by surrogates of the same type.

Found are mail addresses, phone, card and social-security numbers, IP addresses, bank
accounts, long hexadecimal secrets, access keys of known formats, and names behind a title,
with all other mentions of these names in the same text, inflected ones included. Book numbers
(ISBN) stay. A word that is spelt like a name found in its text is taken for it. Names that never follow a title in their text are not found,
nor are names in capitals. A surrogate is drawn from a hash of a secret key and the value,
so that

- the same value gets the same surrogate everywhere, however it is spaced or capitalised
  (a surname alone matches the surname of a full name), and a person has one surrogate in a
  text, whatever the title;
- type and format stay: digits for digits in the same grouping, a man's name for a man's,
  Cyrillic for Cyrillic, capitals for capitals; mail domains become reserved ones;
- different values keep different surrogates. All distinct values of the corpus are
  compared; a value whose surrogate is taken, or is itself a real value, draws again.

Only DataFrame functions are used. What is shuffled are distinct values, not texts. A null
text stays null, an empty one empty, a text without findings unchanged; an empty table stays
empty. Texts are replaced whole, however long. Other columns are kept as they are. Repeated rows
are changed alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.order_minhash import bind
from reelrank.llm.stored import stored
from reelrank.operators.sizing import broadcast_if_small

MEN = "Mr|Mister|Sir|Lord|Herrn|Herr|Monsieur|Señor|Sr|господин|Господин"
WOMEN = "Mrs|Ms|Miss|Lady|Frau|Madame|Mademoiselle|Mme|Mlle|Señorita|Señora|Srta|Sra|госпожа|Госпожа"
ANYONE = "Dra|Dr|Doctor|Doktor|Docteur|Professor|Professeur|Profesora|Profesor|Prof|Rev|доктор|Доктор|профессор|Профессор"
TITLES = rf"(?:(?:{MEN}|{WOMEN}|{ANYONE})\.? )+"
WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:['’-]?\p{Lu}\p{Ll}++)*+"
GROUP = "[0-9a-fA-F]{1,4}"
# How access keys of cloud, code-hosting and chat services begin.
KEY_START = "AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|sk-|xox[abprs]-"
# What case endings may stand in for at the end of a Cyrillic name, and endings that names take.
OPEN_END = "(?:ий|ый|ая|[аяйьео])$"
ENDINGS = "es|s|а|я|у|ю|ы|и|е|о|й|ь|ой|ей|ом|ем|ым|им|ого|его|ому|ему|ий|ый|ая|ую|ых|их|ам|ям|ами|ями|ах|ях"

# Kind and pattern; where two could match at one place, the first does.
PATTERNS = [
    ("mail", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"),
    ("secret", r"(?<![\p{L}\p{N}])(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])"),
    ("token", rf"(?<![\p{{L}}\p{{N}}])(?:{KEY_START})(?=[\w-]*\d)[A-Za-z0-9_-]{{16,}}+"),
    ("account", r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"),
    ("address", r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)"),
    ("net", rf"(?<![\p{{L}}\p{{N}}:.])[23fF][0-9a-fA-F]{{3}}(?:(?::{GROUP}){{7}}|(?::{GROUP}){{0,6}}::(?:{GROUP}(?::{GROUP}){{0,5}})?)(?![\p{{L}}\p{{N}}:])"),
    ("number", r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\p{L}\p{N}])"
               r"|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?![\p{L}\p{N}])"
               r"|(?<![\p{L}\p{N}-])\d{3}-\d{2,3}-\d{4}(?![\p{L}\p{N}-])"
               r"|(?<![\p{L}\p{N}])(?!97[89](?:[ -]?\d){10}(?![ -]?\d))\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
               r"|(?<![\p{L}\p{N}.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\p{L}\p{N}]|[.-]\d)"
               r"|(?<![\p{L}\p{N}.-])0\d(?:[ .-]\d{2}){4}(?![\p{L}\p{N}]|[.-]\d)"
               r"|(?<![\p{L}\p{N}.-])0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,5}(?![\p{L}\p{N}]|[.-]\d)"),
    ("name", rf"(?<![\p{{L}}\p{{N}}]){TITLES}{WORD}(?: {WORD})?"),
]
ENTITY = "|".join(f"(?:{pattern})" for _, pattern in PATTERNS)

GIVEN = {
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Oscar Paul Simon Victor".split(),
    ("woman", "latin"): "Alice Bella Clara Diana Emma Flora Helen Irene Julia Laura Marie Nora Olivia Rosa Vera".split(),
    ("person", "latin"): "Alexis Ariel Jamie Jordan Kim Morgan Quinn Robin Sascha Taylor".split(),
    ("person", "cyrillic"): "Валя Женя Паша Саша Слава Шура".split(),
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Игорь Кирилл Максим Олег".split(),
    ("woman", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Ирина Лариса Мария Ольга".split(),
}
SYLLABLES = {"latin": "bar den fel gor han jel kam lin mor nes pel ros sal tor ven wil".split(),
             "cyrillic": "бар вел гор дан жел кор лин мар нов пет рос сав тих фед чер юр".split()}


def findings(text: Column) -> Column:
    """All personal data in a text, in order, but for names without a title.

    Every pattern asks for a digit, an at sign or a title, and most texts
    hold none of them, so that they are passed over without trying the patterns.
    """
    possible = text.rlike("[0-9@]")
    for title in f"{MEN}|{WOMEN}|{ANYONE}".split("|"):
        possible = possible | F.contains(text, F.lit(title))
    return F.when(possible, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))


# Session setting that holds the key. Surrogates drawn without it can be found out by trying values.
KEY_SETTING = "spark.reelrank.privacyKey"


def secret_key(spark: SparkSession) -> str:
    """The session's key; a fixed one if none is set, for trials on data that is not real."""
    return spark.conf.get(KEY_SETTING, "trial")


def _pick(options: list[str], digest: Column, place) -> Column:
    at = F.pmod(F.xxhash64(digest, F.lit(place) if isinstance(place, int) else place), F.lit(len(options)))
    return F.get(F.array(*map(F.lit, options)), at.cast("int"))


def _joined(options: list[str], digest: Column, places: Column, between: str = "") -> Column:
    return F.array_join(F.transform(places, lambda i: _pick(options, digest, i)), between)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _letters_for(value: Column, digest: Column) -> Column:
    """Another letter of the same case for every letter and another digit for every digit."""
    abc, numbers = list("abcdefghijklmnopqrstuvwxyz"), list("0123456789")
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"\p{Lu}"), F.upper(_pick(abc, digest, i)))
                                    .when(c.rlike(r"\p{L}"), _pick(abc, digest, i))
                                    .when(c.rlike(r"\d"), _pick(numbers, digest, i)).otherwise(c)), "")


def name_words(found: Column) -> Column:
    """Words of a name without its titles."""
    return F.split(F.regexp_replace(found, f"^{TITLES}", ""), " ")


def people(found: Column) -> Column:
    """Each word of the names among a text's findings, as ``written``, with its ``stem`` and ``unit``."""
    names = F.filter(found, lambda f: f.rlike(f"^{TITLES}"))
    return F.flatten(F.transform(names, lambda f: F.zip_with(
        name_words(f), units(f), lambda word, unit: F.struct(
            word.alias("written"), F.when(word.rlike(r"\p{IsCyrillic}{3}"), F.regexp_replace(word, OPEN_END, "")).otherwise(word).alias("stem"),
            unit.alias("unit")))))


def mentioned(word: Column, known: Column) -> Column:
    """``unit`` and ``ending`` of a word that names one of ``people``, in its form or an inflected one."""
    same = F.filter(known, lambda p: p["written"] == word)
    inflected = F.filter(known, lambda p: F.startswith(word, p["stem"])
                         & F.substring(word, F.length(p["stem"]) + 1, F.length(word)).rlike(f"^(?:{ENDINGS})?$"))
    return F.get(F.concat(
        F.transform(same, lambda p: F.struct(p["unit"].alias("unit"), F.lit("").alias("ending"))),
        F.transform(inflected, lambda p: F.struct(p["unit"].alias("unit"), F.substring(
            word, F.length(p["stem"]) + 1, F.length(word)).alias("ending")))), 0)


def settled(unit: Column, known: Column) -> Column:
    """The unit of a given name whose title tells no gender, by another title in the same text if there is one."""
    value = F.regexp_replace(unit, "^person:", "")
    told = F.filter(known, lambda p: (p["unit"] == F.concat(F.lit("man:"), value))
                    | (p["unit"] == F.concat(F.lit("woman:"), value)))
    return F.when(F.startswith(unit, F.lit("person:")), F.coalesce(F.get(told, 0)["unit"], unit)).otherwise(unit)


def with_mentions(known: Column) -> Column:
    """Pattern of all personal data in a text, given its ``people``; these may lack a title elsewhere."""
    names = F.array_join(F.array_distinct(F.transform(known, lambda p: p["stem"])), "|")
    form = F.concat(F.lit("(?:"), names, F.lit(f")(?:{ENDINGS})?"))
    bare = F.concat(F.lit(r"|(?<![\p{L}\p{N}])"), form, F.lit("(?: "), form, F.lit(r")?(?![\p{L}\p{N}])"))
    return F.when(F.size(known) > 0, F.concat(F.lit(ENTITY), bare)).otherwise(ENTITY)


def units(found: Column) -> Column:
    """What a finding stands for, free of format: one ``kind:value``, or one for each part of a name."""
    words = name_words(found)
    title = F.regexp_extract(found, f"^{TITLES}", 0)
    gender = F.when(title.rlike(rf"\b(?:{MEN})\b"), "man").when(title.rlike(rf"\b(?:{WOMEN})\b"), "woman").otherwise("person")
    surname = F.concat(F.lit("surname:"), F.lower(F.element_at(words, -1)))
    name = F.when(F.size(words) > 1, F.array(F.concat(gender, F.lit(":"), F.lower(F.get(words, 0))), surname)).otherwise(F.array(surname))
    is_a = {kind: found.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS}
    return (F.when(is_a["mail"], F.array(F.concat(F.lit("mail:"), F.lower(found))))
            .when(is_a["secret"], F.array(F.concat(F.lit("secret:"), F.lower(found))))
            .when(is_a["token"], F.array(F.concat(F.lit("token:"), found)))
            .when(is_a["account"], F.array(F.concat(F.lit("account:"), F.lower(F.replace(found, F.lit(" "), F.lit(""))))))
            .when(is_a["address"], F.array(F.concat(F.lit("address:"), found)))
            .when(is_a["net"], F.array(F.concat(F.lit("net:"), F.lower(found))))
            .when(is_a["number"], F.array(F.concat(F.lit("number:"), _digits(found))))
            .otherwise(name))


def surrogate(unit: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th surrogate of a unit, free of format as well."""
    kind, value = F.substring_index(unit, ":", 1), F.regexp_replace(unit, "^[a-z]+:", "")
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")

    def drawn(digest: Column) -> Column:
        host = F.sha2(F.concat(F.lit(key), F.substring_index(value, "@", -1)), 256)
        mail = F.concat(_letters_for(F.substring_index(value, "@", 1), digest), F.lit("@"),
                        *(_pick(list("abcdefghijklmnopqrstuvwxyz"), host, i) for i in range(7)), F.lit(".example.org"))
        address = F.concat_ws(".", *((F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)))
        # Later attempts draw longer names, so there is always one left.
        length = F.sequence(F.lit(0), attempt + 2)
        surname = F.when(script == "latin", _joined(SYLLABLES["latin"], digest, length)
                         ).otherwise(_joined(SYLLABLES["cyrillic"], digest, length))
        found = (F.when(kind == "mail", mail).when(kind == "address", address)
                 .when(kind == "net", F.concat_ws(":", F.lit("2001:db8"), *(F.substring(digest, 4 * i + 1, 4) for i in range(6))))
                 .when(kind == "secret", F.substring(F.repeat(digest, 1 + F.length(value) / 64), F.lit(1), F.length(value)))
                 .when(kind == "token", F.concat(F.regexp_extract(value, f"^(?:{KEY_START})", 0), _letters_for(
                     F.regexp_replace(value, f"^(?:{KEY_START})", ""), digest)))
                 .when(kind == "account", F.concat(F.left(value, F.lit(2)), _letters_for(F.substring(value, F.lit(3), F.length(value)), digest)))
                 .when(kind == "number", _letters_for(value, digest))
                 .when(kind == "surname", surname))
        for (gender, written), names in GIVEN.items():
            more = F.when(attempt > 1, F.concat(F.lit("-"), _joined(names, digest, F.sequence(F.lit(2), attempt), "-"))).otherwise("")
            found = found.when((kind == gender) & (script == written), F.lower(F.concat(_pick(names, digest, 0), more)))
        return found

    return bind(F.sha2(F.concat_ws("|", F.lit(key), unit, attempt.cast("string")), 256), drawn)


def _format(found: Column, new: Column, endings: Column) -> Column:
    """Write the surrogates of a finding's units the way the finding was written, names with their ``endings``."""
    first = F.get(new, 0)

    def poured(value: Column, signs: str) -> Column:
        """Put the surrogate's characters one by one where ``value`` has such signs."""
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(signs), F.substring(
            first, F.length(F.regexp_replace(F.left(value, i + 1), f"(?!{signs}).", "")), F.lit(1))).otherwise(c)), "")

    is_a = {kind: found.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS}
    whole = F.when(F.upper(found) == found, F.upper(first)).otherwise(first)
    names = F.transform(new, lambda w, i: F.concat(F.initcap(w), F.coalesce(F.get(endings, i), F.lit(""))))
    return (F.when(is_a["token"], first).when(is_a["mail"] | is_a["secret"] | is_a["address"] | is_a["net"], whole)
            .when(is_a["account"], F.upper(poured(found, "[A-Z0-9]")))
            .when(is_a["number"], poured(found, r"\d"))
            .otherwise(F.concat(F.regexp_extract(found, f"^{TITLES}", 0), F.array_join(names, " "))))


def redrawn(docs: DataFrame, text_col: str, key: str) -> DataFrame:
    """Units that need another attempt than the first, with its number."""
    entity = F.explode(findings(F.col(text_col)))
    values = docs.select(entity.alias("found")).distinct().select(F.explode(units(F.col("found"))).alias("unit")).distinct()
    values = stored(values.withColumn("attempt", F.lit(0)), "values")
    kind = F.substring_index("unit", ":", 1)
    while True:
        drawn = stored(values.withColumn("new", F.concat(kind, F.lit(":"), surrogate(F.col("unit"), F.col("attempt"), key))), "drawn")
        firsts = drawn.groupBy("new").agg(F.min(F.struct("attempt", "unit")).alias("first"), F.count("*").alias("n")).where("n > 1")
        taken = drawn.join(firsts, "new").where(F.col("unit") != F.col("first.unit")).select("unit")
        real = drawn.join(values.select(F.col("unit").alias("new")), "new", "left_semi").select("unit")
        again = stored(taken.unionByName(real).distinct().withColumn("again", F.lit(1)), "again")
        if again.isEmpty():
            return values.where("attempt > 0")
        values = stored(values.join(again, "unit", "left").select("unit", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")), "values")


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                 count_col: str = "replaced") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and how many findings were, as ``count_col``.

    A column of that name is left out; all others are kept.
    """
    text = F.col(text_col)
    again = redrawn(docs, text_col, key)
    n_again = again.count()
    attempts = F.create_map().cast("map<string,int>")
    rows = docs
    if n_again:
        listed = docs.select(id_col, F.explode(findings(text)).alias("found"))
        listed = listed.select(id_col, F.explode(units(F.col("found"))).alias("unit")).join(
            broadcast_if_small(again, n_again), "unit").distinct()
        maps = stored(listed.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("unit", "attempt"))).alias("_attempts")), "attempts")
        rows = docs.join(broadcast_if_small(maps, maps.count(), 100_000), id_col, "left")
        attempts = F.coalesce(F.col("_attempts"), attempts)

    def renewed(found: Column, known: Column) -> Column:
        mention = ~found.rlike(f"[0-9@]|^{TITLES}")
        named = F.when(mention, F.transform(F.split(found, " "), lambda w: mentioned(w, known)))

        def drawn(names: Column) -> Column:
            every = F.transform(F.coalesce(names["unit"], units(found)), lambda u: settled(u, known))
            new = F.transform(every, lambda u: surrogate(u, F.coalesce(F.element_at(attempts, u), F.lit(0)), key))
            return bind(new, lambda n: _format(found, n, names["ending"]))

        return bind(named, drawn)

    def rewritten(found: Column, known: Column) -> Column:
        gaps = F.split(text, with_mentions(known), -1)
        new = F.transform(found, lambda f: renewed(f, known))
        joined = F.array_join(F.flatten(F.zip_with(gaps, new, lambda g, s: F.array(g, F.coalesce(s, F.lit(""))))), "")
        return F.struct(F.when(F.size(found) > 0, joined).otherwise(text).alias("text"), F.size(found).alias("n"))

    def completed(found: Column) -> Column:
        return bind(people(found), lambda known: bind(
            F.when(F.size(known) > 0, F.regexp_extract_all(text, with_mentions(known), F.lit(0))).otherwise(found),
            lambda every: rewritten(every, known)))

    result = rows.withColumn("_new", bind(findings(text), completed))
    kept = [F.col("_new.text").alias(c) if c == text_col else F.col(c) for c in docs.columns if c != count_col]
    return result.select(*kept, F.when(text.isNull(), 0).otherwise(F.col("_new.n")).alias(count_col))

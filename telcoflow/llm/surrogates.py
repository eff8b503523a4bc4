"""Personal data in texts replaced by keyed surrogates of the same type, script and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoflow.llm.common import broadcast_if_small, durable, read_table

_FREE = r"(?<![\p{L}\p{N}_])"
TITLES = {"f": "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|г-жа", "m": "Mr|Herr|Señor|Monsieur|г-н"}
#: Given names that announce a person without a title, where a capitalised word follows.
GIVEN = {
    "f": "Alice|Amélie|Andrea|Angela|Anna|Anne|Barbara|Camille|Carmen|Caroline|Céline|Charlotte|Christine|Claudia|Elena|Elizabeth|Emily|Emma|Hannah|Heike|Helen|Isabel|Jennifer|Julia|Karen|Katharina|Laura|Linda|Lucía|María|Marie|Mary|Monika|Nathalie|Olivia|Patricia|Petra|Sabine|Sarah|Sofía|Sophie|Susan|Ursula",
    "m": "Alejandro|Andreas|Antonio|Carlos|Christopher|Daniel|David|Diego|Felix|François|Hans|Jacques|James|Javier|Jean|Johannes|John|Jorge|José|Juan|Jürgen|Klaus|Luis|Manuel|Matthew|Michael|Miguel|Nicolas|Pablo|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Stefan|Thomas|William|Wolfgang",
}
MONTHS = r"\p{L}{3,10}\.?"
#: Words before a date of birth, and before a phone number that no format gives away. The cheap tests in front spare most places the long ones.
BORN = r"(?<= )(?=[\d\p{Lu}])(?<=(?:[Bb]orn|[Bb]irth|DOB|[Gg]eboren|[Gg]eb\.|[Nn]ée?|[Nn]aissance|[Nn]acid[oa]|[Nn]acimiento)(?: on| am| le| el)?:? )"
CALL = r"(?<= )(?=[(\d])(?<=(?:[Cc]all|[Pp]hone|[Tt]el|[Tt]elefon|[Mm]obile|[Hh]andy|[Tt]éléphone|[Tt]eléfono|[Mm]óvil|[Ff]ax)[.:]{0,2} )"
DATE = rf"\d{{1,2}}[./-]\d{{1,2}}[./-]\d{{4}}|\d{{4}}-\d\d-\d\d|\d{{1,2}}\.? (?:de )?{MONTHS} (?:de )?\d{{4}}|{MONTHS} \d{{1,2}}, \d{{4}}"
#: What counts as personal data. The first pattern that fits at a place wins; later ones name what is left.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "person": _FREE + rf"(?:{TITLES['f']}|{TITLES['m']})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
    + rf"|(?=\p{{Lu}}){_FREE}(?:{GIVEN['f']}|{GIVEN['m']}) \p{{Lu}}\p{{Ll}}+",
    "birth date": rf"{BORN}(?:{DATE})(?!\d)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "ipv6": r"(?<![\p{L}\p{N}:.])[23fF][0-9a-fA-F]{3}(?:(?::[0-9a-fA-F]{1,4}){7}|(?::[0-9a-fA-F]{1,4}){0,5}::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5})?)(?![\p{L}\p{N}:])",
    "phone": r"\+\d[\d .()-]{7,18}\d|(?<![\p{L}\p{N}])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
    # National numbers: 555 123 4567, or nine to twelve digits after a leading zero, grouped or not, but no date.
    r"|(?<![\p{L}\p{N}.,-])[2-9]\d\d \d{3} \d{4}(?![\p{L}\p{N}])"
    r"|(?<![\p{L}\p{N}.,:/-])(?!\d\d[./-]\d\d[./-]\d{4})(?=0(?:[ ./-]?\d){8,11}(?![ ./-]?\d))0\d{1,4}(?:[ ./-]\d{2,8}){1,4}(?!\d)"
    r"|(?<![\p{L}\p{N}.,:/-])0[1-9]\d{8,9}(?![\p{L}\p{N}])"
    rf"|{CALL}(?=\(?\d(?:[ ./()-]{{0,2}}\d){{6,11}}(?!\d))\(?\d[\d ./()-]{{5,18}}\d(?!\d)",
    "secret": r"(?<=(?:password|passwd|secret|token|api_key)[=:]\s?[\"']?)[^\s\"']{6,}|" + _FREE + r"(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[A-Za-z0-9_-]{16,}",
    "number": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){11,18}(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Syllables of invented names by script, with the endings for women, men and family names.
NAMES = {
    "latin": ("ba be bi da de di fa fe ga ka ke la le li lo ma me mi mo na ne ni ra re ri ro sa se ta te ti va".split(), "na", "n", "ner"),
    "cyrillic": ("ба бе би да де ди га ка ке ла ле ли ло ма ме ми мо на не ни ра ре ри ро са се та те ти ва ве ви".split(), "на", "н", "ко"),
}
#: Draws for an entity whose surrogates keep colliding; after that it gets a unique placeholder.
MAX_DRAWS = 12
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзиклмнопрстуфхцчшыэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЫЭЮЯ")
CLASSES = (r"\p{N}", r"[\p{Ll}&&[^\p{IsCyrillic}]]", r"[\p{Lu}&&[^\p{IsCyrillic}]]", r"[\p{Ll}&&\p{IsCyrillic}]", r"[\p{Lu}&&\p{IsCyrillic}]")


def _byte(digest: Column, i: Column | int) -> Column:
    """The `i`-th byte of a hex digest, which repeats if `i` is beyond its end."""
    i = F.lit(i) if isinstance(i, int) else i
    return F.conv(F.substr(digest, 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")


def _same_shape(mention: Column, digest: Column) -> Column:
    """Each letter or digit replaced by one of its kind, case and script; everything else stays.

    The n-th letter or digit depends on n alone, so one number written in two ways keeps its digits. The part of
    an e-mail address after its last dot and the country code of a phone number stay.
    """
    kept = F.coalesce(F.nullif(F.regexp_extract(mention, r"^(?:\+\d{1,2}(?=[ (.-])|AKIA)", 0), F.lit("")), F.lit(""))
    tail = F.when(mention.contains("@"), F.regexp_extract(mention, r"\.[^.]*$", 0)).otherwise("")
    middle = F.substr(mention, F.length(kept) + 1, F.length(mention) - F.length(kept) - F.length(tail))

    def add(a: Column, c: Column) -> Column:
        place = _byte(digest, a["n"]) + (a["n"] / 64).cast("int") * 7
        new = F.when(F.lit(False), c)
        for letters, kind in zip(ALPHABETS, CLASSES):
            new = new.when(c.rlike(kind), F.substr(F.lit(letters), place % len(letters) + 1, F.lit(1)))
        return F.struct((a["n"] + new.isNotNull().cast("int")).alias("n"), F.concat(a["out"], F.coalesce(new, c)).alias("out"))

    start = F.struct(F.lit(0).alias("n"), F.lit("").alias("out"))
    return F.concat(kept, F.aggregate(F.split(middle, ""), start, add, lambda a: a["out"]), tail)


def _person(mention: Column, key: Column) -> Column:
    """The same title with invented names of the title's gender and the name's script; a word keeps its surrogate."""
    title = F.regexp_extract(mention, rf"^(?:{TITLES['f']}|{TITLES['m']})\.? ", 0)
    words = F.split(F.substr(mention, F.length(title) + 1), " ")
    female = mention.rlike(rf"^(?:{TITLES['f']}|{GIVEN['f']})(?![\p{{L}}])")

    def name(word: Column, i: Column) -> Column:
        digest, made = F.sha2(F.concat_ws("|", key, word), 512), F.when(F.lit(False), word)
        for script, (syllables, woman, man, family) in NAMES.items():
            parts = F.array(*map(F.lit, syllables))
            stem = F.concat(*(F.get(parts, _byte(digest, k) % len(syllables)) for k in range(3)))
            last = F.when(i + 1 == F.size(words), family).when(female, woman).otherwise(man)
            test = word.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~word.rlike(r"\p{IsCyrillic}")
            made = made.when(test, F.initcap(F.concat(stem, last)))
        return made

    return F.concat(title, F.array_join(F.transform(words, name), " "))


def _date(mention: Column, digest: Column) -> Column:
    """Another real date in the same format; a month's name stays."""

    def part(text: Column, i: Column) -> Column:
        days = F.when((i == 2) | mention.contains("/"), 12).otherwise(28)
        number = (_byte(digest, i) % days + 1).cast("string")
        year = (_byte(digest, i) % 90 + 1920).cast("string")
        return F.when(text.rlike(r"^\d{4}$"), year).when(text.rlike(r"^\d\d$"), F.lpad(number, 2, "0")).when(text.rlike(r"^\d$"), (_byte(digest, i) % 9 + 1).cast("string")).otherwise(text)

    return F.array_join(F.transform(F.regexp_extract_all(mention, F.lit(r"\d+|\D+"), F.lit(0)), part), "")


def _canonical(text: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common."""
    return F.when(kind.isin("ip", "ipv6", "birth date"), F.lower(text)).otherwise(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]", "")))


def _draw(entities: DataFrame, key: str) -> DataFrame:
    """`surrogate` of each `mention`, from the key, the entity's `canonical` form and the number of its `draw`."""
    seed = F.concat_ws("|", F.lit(key), "kind", "draw")
    digest = F.sha2(F.concat_ws("|", seed, "canonical"), 512)
    octets = F.array_join(F.array(*((_byte(digest, k) % 223 + 1).cast("string") for k in range(4))), ".")
    made = F.when(F.col("kind") == "ip", octets).when(F.col("kind") == "person", _person(F.col("mention"), seed))
    made = made.when(F.col("kind") == "birth date", _date(F.col("mention"), digest))
    made = made.when(F.col("kind") == "ipv6", F.array_join(F.array(*(F.substring(digest, 4 * k + 1, 4) for k in range(8))), ":"))
    unique = F.concat(F.lit("["), "kind", F.lit(" "), F.substring(digest, 1, 24), F.lit("]"))
    return entities.withColumn("surrogate", F.when(F.col("draw") >= MAX_DRAWS, unique).otherwise(made.otherwise(_same_shape(F.col("mention"), digest))))


def surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """`mention, kind, surrogate` for the distinct values of column `mention`.

    Different entities never share a surrogate and no surrogate is a mention of the corpus: entities that
    collide draw again. Both are compared without letter case, blanks and
    dashes, so two numbers never get the same digits in different formats. Spellings of one entity share the digest and so the
    letters and digits. There are few dates: where a corpus uses most of them up, the rest get placeholders.
    """
    kind = F.when(F.lit(False), "")
    for name, pattern in PATTERNS.items():
        # Key words and neighbours that a pattern looks back on are not part of the mention.
        kind = kind.when(F.regexp_extract("mention", f"^(?:{pattern})$", 0) != "", name)
    dated = F.regexp_extract("mention", f"^(?:{DATE})$", 0) != ""
    entities = mentions.select("mention").distinct().withColumn("kind", kind.when(dated, "birth date").otherwise("secret"))
    entities = durable(entities.withColumn("canonical", _canonical(F.col("mention"), F.col("kind"))).withColumn("draw", F.lit(0)))
    while True:
        drawn = durable(_draw(entities, key).withColumn("form", _canonical(F.col("surrogate"), F.col("kind"))))
        owners = drawn.groupBy("form").agg(F.min(F.struct("kind", "canonical")).alias("owner"))
        real = entities.select(F.col("canonical").alias("form"), F.lit(True).alias("real")).distinct()
        checked = drawn.join(owners, "form").join(real, "form", "left")
        clash = (F.struct("kind", "canonical") != F.col("owner")) | F.col("real").isNotNull()
        again = checked.where(clash).select("kind", "canonical").distinct().withColumn("clash", F.lit(1))
        entities = durable(entities.join(again, ["kind", "canonical"], "left").select("mention", "kind", "canonical", (F.col("draw") + F.coalesce("clash", F.lit(0))).alias("draw")))
        if again.isEmpty() or entities.agg(F.max("draw")).first()[0] > MAX_DRAWS:
            return drawn.select("mention", "kind", "surrogate")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with personal data in `text` replaced, and `n_replaced`, the number of replacements.

    The same entity gets the same surrogate in all documents, for one `key`. NULL texts stay NULL. Surrogates are
    brought back by the text itself, so NULL and repeated ids are no matter. Other columns may have any name; one
    called `n_replaced` is replaced. Texts are searched once; they are
    shuffled only if the surrogates are too many to send round.
    """
    text_id, found = F.md5(F.col("text").cast("binary")), F.col("text").rlike(ANY)
    mentions = docs.where(found).select(text_id.alias("found_id"), F.posexplode(F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(0))).alias("place", "mention"))
    mentions = durable(mentions.distinct())
    named = mentions.join(surrogate_table(mentions, key), "mention")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("place", "surrogate"))), lambda s: s["surrogate"])
    by_text = named.groupBy("found_id").agg(ordered.alias("found_surrogates"))
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), text_id.alias("text_id"))
    joined = packed.join(broadcast_if_small(durable(by_text)), F.col("text_id") == F.col("found_id"), "left")
    pieces = F.zip_with(F.split("doc.text", ANY, -1), "found_surrogates", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.when(F.col("found_id").isNotNull(), F.array_join(pieces, "")).otherwise(F.col("doc.text"))
    n_replaced = F.coalesce(F.size("found_surrogates"), F.lit(0))
    columns = [changed.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return joined.select(*columns, F.greatest(n_replaced, F.lit(0)).alias("n_replaced"))


def private_documents(spark: SparkSession, folder: str, key: str = "telcoflow") -> DataFrame:
    """Every document with its personal data replaced. Use a secret `key` for texts that leave the house."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), key)

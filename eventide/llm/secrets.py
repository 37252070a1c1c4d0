"""Secrets in texts: known formats, and strings that look random to two Markov models.

Known formats are found by pattern. Other long strings are judged by two models of
how characters follow each other, one of random strings and one of ordinary
identifiers. Random strings are what the patterns found, and apart from those, strings
drawn here from the usual alphabets of keys and tokens: a corpus may hold only one kind.
Ordinary ones are long strings of letters alone, as they are and joined in the ways of
names and paths. A string is a secret if it is far likelier as a random one of either sort.

All of it is DataFrame code. The trained models are one table with a number for each
two ASCII characters, whatever the size of the corpus.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.scratch import stored

#: Values of assignments to telling names: the name, then the value as group 2.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of spans in the order in which they are listed, with their patterns.
KINDS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "[A-Za-z0-9+/_-]{20,}",
}
#: Alphabets of keys and tokens: base62, both forms of base64, and one case with digits.
_BASE62 = ascii_lowercase + ascii_uppercase + digits
ALPHABETS = [_BASE62, _BASE62 + "+/", _BASE62 + "-_", ascii_lowercase + digits, ascii_uppercase + digits]
#: Strings drawn from each alphabet, and their length.
DRAWN, DRAWN_LENGTH = 500, 40
#: Ordinary strings for texts that have few long ones.
ORDINARY = [
    "internationalization", "characteristically", "thequickbrownfoxjumpsoverthelazydog", "packmyboxwithfivedozenliquorjugs", "acknowledgementrequired",
    "responsibilities", "configurationmanager", "applicationproperties", "Donaudampfschifffahrtsgesellschaft", "Geschwindigkeitsbegrenzung", "anticonstitutionnellement",
    "electroencefalografista", "defaultmessagehandler", "downloadexpirationperiod", "knowledgeworkflowquery", "maximumbufferlength",
]
#: Characters that an assigned value needs.
LEAST_VALUE = 6
#: Natural logarithm of how much likelier a string must be as a random one.
LEAST_RATIO = 15.0
#: Counts added for characters that never occur, and for pairs by how often their second character occurs.
SMOOTHING, BACK_OFF = 0.5, 8.0


def _pieces(pattern: str) -> Column:
    """The matches of a text, each with the number of code points between it and the one before."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    return F.when(F.col("text").rlike(pattern), F.arrays_zip(found.alias("value"), gaps.alias("gap")))


def _spans(scan: DataFrame) -> DataFrame:
    """(row, kind, start, end, value) for every match of every kind."""
    kinds = [scan.select("row", F.lit(i).alias("kind"), F.posexplode(kind)).select("row", "kind", "pos", "col.*") for i, kind in enumerate(KINDS)]
    rows = kinds[0]
    for more in kinds[1:]:
        rows = rows.unionByName(more)
    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(so_far)
    rows = rows.withColumn("end", end).where("value IS NOT NULL")
    return rows.select("row", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def _pairs(value: str) -> Column:
    """A number for each two characters that follow each other."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    return F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: a * 128 + b)


def _drawn(spark: SparkSession) -> DataFrame:
    """Random strings over each of the alphabets, always the same."""
    def draw(k: int, alphabet: str) -> Column:
        letters = F.array(*map(F.lit, alphabet))
        places = F.sequence(F.lit(1), F.lit(DRAWN_LENGTH))
        return F.array_join(F.transform(places, lambda i: F.get(letters, F.pmod(F.xxhash64("id", i, F.lit(k)), F.lit(len(alphabet))).cast("int"))), "")

    drawn = F.array(*(draw(k, alphabet) for k, alphabet in enumerate(ALPHABETS)))
    return spark.range(DRAWN).select(F.explode(drawn).alias("value"), F.lit(True).alias("random"))


def _joined(plain: DataFrame) -> DataFrame:
    """Strings of letters as they are, and their parts joined as in names of code, constants, files and paths."""
    parts = F.regexp_extract_all("value", F.lit("[A-Za-z]{1,7}"), F.lit(0))
    number = lambda part: F.pmod(F.xxhash64("value", part), F.lit(3000)).cast("string")
    forms = F.array(
        "value", F.array_join(F.transform(parts, F.initcap), ""), F.upper(F.array_join(parts, "_")), F.array_join(parts, "-"), F.array_join(parts, "/"),
        F.array_join(F.transform(parts, lambda part: F.concat(part, F.lit("-"), number(part))), "-"),
        F.array_join(F.transform(parts, lambda part: F.concat(part, number(part))), "_"),
    )
    return plain.select(F.explode(forms).alias("value"), F.lit(False).alias("random"))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random against ordinary) of all two ASCII characters.

    ``samples`` has ``value`` (ASCII strings) and ``random`` (boolean). Where one of the
    classes has no samples, every ratio is 0.
    """
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(_pairs("value")).alias("pair"))
    counts = {(row.random, row.pair): row["count"] for row in pairs.groupBy("random", "pair").count().collect()}  # 2 * 128 * 128 at most
    ratios = np.zeros((128, 128))
    if len({random for random, _ in counts}) == 2:
        for random, sign in ((True, 1), (False, -1)):
            seen = np.zeros(128 * 128)
            for (k, pair), n in counts.items():
                seen[pair] += n * (k == random)
            seen = seen.reshape(128, 128)
            # A character that rarely follows another is judged by how often it occurs at all.
            alone = (seen.sum(axis=0) + SMOOTHING) / (seen.sum() + 128 * SMOOTHING)
            ratios += sign * np.log((seen + BACK_OFF * alone) / (seen.sum(axis=1, keepdims=True) + BACK_OFF))
    # Rules such as ------ repeat a character; that never speaks for a random string.
    np.fill_diagonal(ratios, np.minimum(ratios.diagonal(), 0))
    return ratios.ravel().tolist()


def random_ratio(value: str, ratios: list[float]) -> Column:
    """Log of how much likelier a string column is as a random string."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _secrets(docs: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys`` of each row, with its secrets: ``base`` of known formats, ``spans`` with those that the models add."""
    scan = docs.select(*keys, *(_pieces(pattern).alias(kind) for kind, pattern in KINDS.items()))
    scan = stored(scan.withColumn("row", F.monotonically_increasing_id()), "matches")
    value = F.when(F.col("kind") == 0, F.regexp_extract("value", ASSIGN, 2)).otherwise(F.col("value"))
    spans = stored(_spans(scan).withColumn("value", value).where((F.col("kind") > 0) | (F.length("value") >= LEAST_VALUE)), "spans")

    known = spans.where("kind < 3").select("value", F.lit(True).alias("random"))
    plain = spans.where("kind = 3").where(F.col("value").rlike("^[A-Za-z]+$")).select("value")
    spark = docs.sparkSession
    plain = _joined(plain.union(spark.range(1).select(F.explode(F.array(*map(F.lit, ORDINARY))))))
    ratio = F.greatest(*(random_ratio("value", train_ratios(random.union(plain))) for random in (known, _drawn(spark))))
    secret = spans.where((F.col("kind") < 3) | (ratio >= LEAST_RATIO))

    lists = secret.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    lists = lists.withColumn("base", F.filter("spans", lambda s: s["kind"] < 3))
    new = F.filter("spans", lambda s: (s["kind"] < 3) | ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    none = F.array().cast(lists.schema["spans"].dataType)
    found = scan.select(*keys, "row").join(lists.withColumn("spans", new), "row", "left")
    return found.select(*keys, F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each text as spans of code points, end exclusive.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    input row: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the matches of each known
    format; ``base_sha256``, the digest of their list; ``spans``, the list of all secrets as
    ``kind:start:end``, by start and kind, joined by commas; and ``n_random``, how many
    of them only the models found. Those don't overlap the others. Null and empty
    texts have none.
    """
    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return _secrets(docs, "doc_id").select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), number(3).alias("n_random"),
    )


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret of ``text``; secrets that overlap get one mark."""
    keyed = docs.select(F.struct("*").alias("doc"), "text", F.md5("text").alias("key"))
    found = _secrets(keyed, "key").where(F.size("spans") > 0).dropDuplicates(["key"]).select("key", "spans")

    def hide(done: Column, span: Column) -> Column:
        text = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), F.concat(done["out"], text, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    hidden = F.aggregate("spans", start, hide, lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(hidden)
    return keyed.join(found, "key", "left").select(*((text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))

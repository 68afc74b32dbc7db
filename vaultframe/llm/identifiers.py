"""Personal identifiers in texts: known forms by pattern, unknown ones by the company they keep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultframe.llm.tables import corpus_table, row_key, stored

#: Known kinds, in the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone")

#: Kind of the identifiers that only their context and shape give away.
FOUND = "id"

#: Rounds of scoring, and the score from which an unknown identifier is reported.
ROUNDS = 3
CONFIDENCE = 0.8

# Stand-ins for a character between two others, so that repeated groups become plain character
# runs, which Java's matcher reads without recursion. Texts keep their length.
_JOINT = "\x01"

_CREDENTIAL = r"""(?i)(?:token|secret|password|passwd|api[_-]?key)\s*[=:]\s*["']?$"""


def _views(text: Column) -> dict[str, tuple[Column, str]]:
    """For each kind, the text to search and the pattern; lookbehinds keep long runs linear."""
    plain = F.translate(text, _JOINT, "\x02")
    dotted = F.when(F.contains(text, F.lit("@")), F.regexp_replace(plain, r"\.(?=[A-Za-z0-9-])", _JOINT)).otherwise("")
    local = r"A-Za-z0-9._%+\x01-"
    octets = r"\.".join(["[0-9]++"] * 4)
    return {
        "email": (dotted, rf"(?:\G|(?<![{local}]))[{local}]++@[A-Za-z0-9-]++\x01[A-Za-z0-9\x01-]++"),
        "ip": (text, rf"(?<![0-9]){octets}"),
        "card": (F.regexp_replace(plain, r"(?<=[0-9])[ -](?=[0-9])", _JOINT), r"[0-9][0-9\x01]++"),
        "phone": (text, r"\+[0-9][ ().0-9-]+[0-9]"),
        FOUND: (text, r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{6,}+"),
    }


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match is valid for its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return (F.when(kind == "ip", value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
            .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True))


def find_matches(docs: DataFrame) -> DataFrame:
    """All valid matches: ``key``, ``kind``, ``start``, ``end`` (characters), ``value`` and the text ``before``.

    Places follow from the lengths of the matches and of the text between them.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    views = _views(F.col("text"))
    hits = F.array(*(F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all(view, F.lit(pattern), 0).alias("hits"))
                     for kind, (view, pattern) in views.items()))
    rows = (docs.select(row_key(docs).alias("key"), text.alias("text"))
            .select("key", "text", F.explode(F.filter(hits, lambda x: F.size(x["hits"]) > 0)).alias("found"))
            .select("key", "text", "found.*"))
    gaps = reduce(lambda found, kind: found.when(F.col("kind") == kind, F.split(*views[kind], -1)), views, F)
    parts = rows.select("key", "kind", F.posexplode(F.arrays_zip(gaps.alias("gap"), F.col("hits").alias("hit"))))
    parts = parts.select("key", "kind", "pos", F.length("col.gap").alias("gap"), F.col("col.hit").alias("value"),
                         F.right("col.gap", F.lit(60)).alias("before")).where("value is not null")
    so_far = Window.partitionBy("key", "kind").orderBy("pos")
    # Repeated rows have the same matches at the same places; each counts once.
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return (parts.dropDuplicates(["key", "kind", "pos"]).withColumn("end", end)
            .withColumn("start", F.col("end") - F.length("value"))
            .where(_holds(F.col("kind"), F.col("value")))
            .select("key", "kind", "start", "end", "value", "before"))


def _without_overlaps(matches: DataFrame) -> DataFrame:
    """Drop unknown identifiers that touch a known one."""
    known = F.col("kind") != FOUND
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("key").orderBy("start", "end").rowsBetween(1, Window.unboundedFollowing)
    free = ((F.coalesce(F.max(F.when(known, F.col("end"))).over(before), F.lit(0)) <= F.col("start"))
            & F.coalesce(F.min(F.when(known, F.col("start"))).over(after) >= F.col("end"), F.lit(True)))
    return matches.withColumn("free", free).where(known | F.col("free")).drop("free")


def _patterns() -> Column:
    """The lexical patterns of a match: the word before it, the two words before it, and its shape."""
    value, before = F.col("value"), F.lower(F.rtrim("before"))
    letters = (F.when(value.rlike("^[0-9]+$"), "digits").when(value.rlike("^[0-9A-Fa-f]+$"), "hex")
               .otherwise(F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]+", "9")))
    return F.array_distinct(F.array(
        F.concat(F.lit("1:"), F.regexp_extract(before, r"(\S+)$", 1)),
        F.concat(F.lit("2:"), F.regexp_extract(before, r"(\S+\s+\S+)$", 1)),
        F.concat(F.lit("shape:"), letters, F.length(value).cast("string"))))


def score_values(matches: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score values by the patterns they share with known identifiers: ``value`` and ``score``.

    Known identifiers and values assigned to a credential have score 1. In each round a
    pattern scores the mean of its values, two unknown ones added, and an unknown value the
    best of its patterns. Both sides are summed before they are joined, so that a pattern
    before a third of all values is no burden.
    """
    seed = ((F.col("kind") != FOUND) | F.col("before").rlike(_CREDENTIAL)).cast("double")
    edges = stored(matches.select("value", seed.alias("seed"), F.explode(_patterns()).alias("pattern"))
                   .groupBy("value", "pattern").agg(F.max("seed").alias("seed"))
                   .withColumn("seed", F.max("seed").over(Window.partitionBy("value"))), "identifier-patterns")
    values = edges.select("value", F.col("seed").alias("score")).distinct()
    for _ in range(rounds):
        patterns = (edges.join(values, "value").groupBy("pattern")
                    .agg((F.sum("score") / (F.count("*") + 2)).alias("pattern_score")))
        values = (edges.join(patterns, "pattern").groupBy("value")
                  .agg(F.greatest(F.max("seed"), F.max("pattern_score")).alias("score")))
    return values


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Known identifiers and the unknown ones that score at least ``CONFIDENCE``.

    Returns ``key`` (see ``row_key``), ``kind``, ``start``, ``end`` and ``value``. Null and empty
    texts have none; repeated rows have theirs once.
    """
    matches = stored(_without_overlaps(find_matches(docs)), "identifiers")
    unknown = matches.where(F.col("kind") == FOUND)
    sure = score_values(matches).where(F.col("score") >= CONFIDENCE).select("value")
    return (matches.where(F.col("kind") != FOUND).unionByName(unknown.join(sure, "value", "left_semi"))
            .select("key", "kind", "start", "end", "value"))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, (*KINDS, FOUND))), x["rank"]), x["start"], x["end"])), ",")


def list_identifiers(docs: DataFrame) -> DataFrame:
    """One row per document: the number of identifiers of each known kind and all spans as text."""
    found = find_identifiers(docs)
    rank = F.array_position(F.array(*map(F.lit, (*KINDS, FOUND))), F.col("kind")).cast("int")
    span = F.struct("start", rank.alias("rank"), "end")
    known = F.when(F.col("kind") != FOUND, span)
    per_doc = found.groupBy("key").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS),
        _listing(F.collect_list(known)).alias("base"), _listing(F.collect_list(span)).alias("spans"))
    return (docs.select("doc_id", row_key(docs).alias("key")).join(per_doc, "key", "left")
            .select("doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS),
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """Replace every identifier in ``text`` by its kind in brackets; all other columns stay.

    Of overlapping identifiers the first is replaced, up to the end of the last.
    """
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = (find_identifiers(docs).withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
             .where(F.col("end") > F.col("from")))
    marked = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("from", "start", "end", "kind"))).alias("cuts"))
    text = F.col("_doc.text")
    part = lambda x: F.concat(
        text.substr(x["from"].cast("int") + 1, F.greatest(x["start"] - x["from"], F.lit(0)).cast("int")),
        F.when(x["start"] >= x["from"], F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(""))
    rest = text.substr(F.element_at("cuts", -1)["end"].cast("int") + 1, F.length(text))
    masked = F.when(F.col("cuts").isNull(), text).otherwise(
        F.concat(F.array_join(F.transform("cuts", part), ""), rest))
    rows = docs.select(row_key(docs).alias("key"), F.struct("*").alias("_doc")).join(marked, "key", "left")
    return rows.select(*(masked.alias("text") if name == "text" else F.col(f"_doc.`{name}`") for name in docs.columns))


def list_document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers of all documents."""
    return list_identifiers(corpus_table(spark, data_dir, "documents"))

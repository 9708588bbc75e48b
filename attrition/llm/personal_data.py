"""Personal data in texts, and the words of the same texts that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.session import cut_lineage
from attrition.sources.tables import read_table

# Stand-ins, in a copy of the text, for a separator inside a number and a dot inside a
# host name. With them a run of characters is enough to match either, so that no
# text, however long, makes a pattern backtrack or recurse.
JOINT, DOT = "\u0001", "\u0002"
LOCAL, HOST = r"[A-Za-z0-9._%+\x02-]", "[A-Za-z0-9-]"
KINDS = ("email", "ip", "card", "phone")

SUPPORT = 3             # different texts in which a word must stand together with the entity
GENERALISE, REMOVE = 0.8, 0.95  # disclosure from which a word is replaced, or taken out
SPAN = "struct<kind:string,start:int,end:int,text:string>"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Matches with their code-point bounds, added up from the lengths of matches and gaps."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["text"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    parts = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("text")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(parts, nothing, add, lambda state: state["spans"])


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["text"], "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers: leftmost matches of each kind that are valid."""
    plain = F.replace(F.replace(text, F.lit(JOINT), F.lit("!")), F.lit(DOT), F.lit("!"))
    hosts = F.regexp_replace(plain, rf"\.(?<={HOST}.)(?={HOST})", DOT)
    numbers = F.regexp_replace(plain, r"[ -](?<=[0-9].)(?=[0-9])", JOINT)
    none = F.array().cast(f"array<{SPAN}>")
    email = F.when(F.contains(text, F.lit("@")), _spans(
        hosts, rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++\x02[A-Za-z0-9\x02-]++", "email")).otherwise(none)
    ip = F.filter(_spans(plain, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip"), lambda s: F.forall(
        F.split(s["text"], r"\."), lambda part: F.lpad(F.regexp_replace(part, "^0+", ""), 3, "0").between("000", "255")
        & (F.length(F.regexp_replace(part, "^0+", "")) <= 3)))
    card = F.filter(_spans(numbers, r"(?<![0-9\x01])[0-9][0-9\x01]{12,}+", "card"),
                    lambda s: F.length(_digits(s)).between(13, 19) & F.call_function("luhn_check", _digits(s)))
    phone = F.when(F.contains(text, F.lit("+")), F.filter(
        _spans(plain, r"\+[0-9][ ().0-9-]+[0-9]", "phone"), lambda s: F.length(_digits(s)).between(9, 15))).otherwise(none)
    return F.concat(email, ip, card, phone)


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.split(text, r"[^\p{L}]+"), F.lower))


def _masked(text: Column, spans: Column) -> Column:
    """The text with a zero for every character of the spans, so that all else keeps its place."""

    def cover(state: Column, span: Column) -> Column:
        start = F.greatest(span["start"], state["at"])
        parts = F.array(F.substring(text, state["at"] + 1, start - state["at"]), F.repeat(F.lit("0"), span["end"] - start))
        after = F.struct(span["end"].alias("at"), F.concat(state["parts"], parts).alias("parts"))
        return F.when(span["end"] > state["at"], after).otherwise(state)

    bounds = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(bounds, nothing, cover, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))


def disclosing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Words that reveal an entity, by text: ``text_key`` and ``terms`` (spans with their disclosure).

    The disclosure of a word is the share of an entity's information that the
    word carries: log(p(entity, word) / p(entity) p(word)) / -log p(entity), with
    probabilities over all different texts. It is 1 for a word that stands in no
    text without the entity. Such a word is marked wherever it stands in the
    entity's texts, outside the base spans.
    """
    private = found.filter("size(base) > 0").select("text_key", "private", "base").distinct()
    mentions = private.select("text_key", F.explode(F.array_distinct(F.transform("base", lambda s: F.lower(s["text"])))).alias("entity"))
    entities = mentions.groupBy("entity").agg(F.count("*").alias("with_entity")).filter(F.col("with_entity") >= SUPPORT)
    company = (mentions.join(entities.select("entity"), "entity")
               .join(private.select("text_key", _words(F.col("private")).alias("words")), "text_key")
               .select("text_key", "entity", F.explode("words").alias("term")).filter("term <> ''"))
    together = company.groupBy("entity", "term").agg(F.count("*").alias("both")).filter(F.col("both") >= SUPPORT)
    everywhere = (texts.select("text").distinct().select(F.explode(_words(F.col("text"))).alias("term"))
                  .groupBy("term").agg(F.count("*").alias("with_term")))
    total = found.select("text_key").distinct().count()
    information = F.log(F.col("both") * total / (F.col("with_entity") * F.col("with_term")))
    telling = cut_lineage(together.join(entities, "entity").join(everywhere, "term")
                          .withColumn("disclosure", information / F.log(F.lit(total + 1) / F.col("with_entity")))
                          .filter(F.col("disclosure") >= GENERALISE).select("entity", "term", "disclosure"))
    marked = (company.join(telling, ["entity", "term"]).groupBy("text_key", "term").agg(F.max("disclosure").alias("disclosure"))
              .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("telling")))
    spans = F.transform(_spans(_masked(F.col("private"), F.col("base")), r"\p{L}++", "term"), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.element_at("telling", F.lower(s["text"])).alias("disclosure")))
    return private.join(marked, "text_key").select(
        "text_key", F.filter(spans, lambda s: s["disclosure"].isNotNull()).alias("terms")).filter("size(terms) > 0")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``doc_id``, ``text_key``, ``base`` and ``terms``.

    ``base`` has the valid e-mail and IP addresses, card and phone numbers.
    ``terms`` has the words of the same text that reveal them, judged by their
    company in all texts; texts without base spans have none. Bounds are code
    points, ends exclusive. Equal texts count once and get equal spans.

    Null and empty texts have no spans; null ids stay null; repeated rows are
    all returned; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = cut_lineage(texts.withColumn("base", base_spans(F.col("text"))).select(
        "doc_id", F.xxhash64("text").alias("text_key"), "base", F.when(F.size("base") > 0, F.col("text")).alias("private")))
    terms = disclosing_terms(texts, found)
    return found.drop("private").join(terms, "text_key", "left")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in their texts.

    Base spans become their kind in brackets. Words that reveal them become
    "[detail]", or go if they reveal nearly everything. Where spans overlap, the
    first one counts. Texts without spans, null ones too, stay as they are.
    """
    found = find_personal_data(docs, id_col, text_col).filter("size(base) > 0").dropDuplicates(["text_key"])
    terms = F.transform(F.coalesce("terms", F.array()), lambda s: F.struct(
        s["start"], s["end"], F.when(s["disclosure"] >= REMOVE, "").otherwise("[detail]").alias("by")))
    base = F.transform("base", lambda s: F.struct(s["start"], s["end"], F.concat(F.lit("["), s["kind"], F.lit("]")).alias("by")))
    spans = found.select("text_key", F.sort_array(F.concat(base, terms)).alias("_spans"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text_col, state["at"] + 1, span["start"] - state["at"])
        after = F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(kept, span["by"])).alias("parts"))
        return F.when(span["start"] >= state["at"], after).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    redacted = F.aggregate("_spans", start, replace, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text_col, s["at"] + 1, F.length(text_col))))
    joined = docs.join(spans, F.xxhash64(F.col(text_col).cast("string")) == spans["text_key"], "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNotNull(), redacted).otherwise(F.col(text_col))).select(docs.columns)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = _written(F.col("base"))
    every = F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(_written(F.col("terms")), F.lit("")))
    counts = [F.size(F.filter(F.col("base.kind"), lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), every.alias("spans"))

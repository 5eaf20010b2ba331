"""Find personal data: exact patterns, and boosted trees over looser candidates."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import saved

KINDS = ("email", "ip", "card", "phone")
# Formats that are personal data if the kind's check holds as well. Look-behinds and
# possessive repeats change no match; they keep long runs of one character class linear.
EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser formats that propose candidates: written-out signs, other separators, no prefix.
LOOSE = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[\p{L}0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[\p{L}0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:(?:\.|,|\[\.\]|\(\.\)|\(dot\))[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./_ -]{0,2}[0-9]{2,6}){2,4}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+|00)?\(?[0-9]{1,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,5}(?![0-9A-Za-z])",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
NAMING = r"(?i)(?:mail|contact|tel|phone|call|fax|mobile|ip|host|server|card|visa|account|pay)[^\p{L}0-9]*$"
PRECISION = 0.98


def exact_check(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (
        F.when(kind == "ip", found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(F.lit(True))
    )


def matches(text: Column, kind: str, pattern: str, exact: bool) -> Column:
    """Each match with its surroundings; ``gap`` counts the characters since the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def described(match: Column, i: Column) -> Column:
        gap = F.get(between, i)
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(exact).alias("exact"), i.alias("nth"), match.alias("match"), F.length(gap).alias("gap"),
            F.right(gap, F.lit(24)).alias("before"), F.left(F.get(between, i + 1), F.lit(1)).alias("after"),
        )

    return F.transform(found, described)


def located_matches(docs: DataFrame, text: str) -> DataFrame:
    """A row per match with its start and end, behind one row for the text itself.

    ``_row`` tells the rows of ``docs`` apart; ``_doc`` is only kept on the row of the text,
    whose kind is null. Positions are running sums over a text's matches, so their number in
    one text is not limited.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    proposed = F.concat(*[matches(value, k, p, exact) for exact, patterns in ((True, EXACT), (False, LOOSE)) for k, p in patterns.items()])
    # Every pattern needs a digit or a sign that stands for "at".
    proposed = F.when(value.rlike(r"[0-9@]|\(at\)|\[at\]"), proposed)
    each = F.explode(F.concat(F.array(F.lit(None)), F.coalesce(proposed, F.array())))
    # Numbered before the matches are laid out: a number made beside them would count matches.
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).select("_doc", "_row", each.alias("_m")).select(
        F.when(F.col("_m").isNull(), F.col("_doc")).alias("_doc"), "_row", "_m.*"
    )
    up_to = Window.partitionBy("_row", "kind", "exact").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("match")
    return (
        rows.withColumn("end", F.sum(F.col("gap") + size).over(up_to))
        .withColumn("start", F.col("end") - size)
        .withColumn("valid", F.coalesce(F.col("exact") & exact_check(F.col("kind"), F.col("match")), F.lit(False)))
        .where("kind is null or valid or not exact")
        .drop("nth", "gap")
    )


def overlaps_exact() -> Column:
    """Whether a candidate shares characters with a valid exact match of its text."""
    by_start = Window.partitionBy("_row").orderBy("start", F.desc("valid")).rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy("_row").orderBy(F.desc("start"), F.desc("valid")).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(F.col("valid"), F.col("end"))).over(by_start)
    begun = F.min(F.when(F.col("valid"), F.col("start"))).over(backwards)
    return F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(begun < F.col("end"), F.lit(False))


def features() -> dict[str, Column]:
    """Format and context of a candidate, as small whole numbers."""
    match, count = F.col("match"), lambda pattern: F.regexp_count("match", F.lit(pattern))
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "is_email": (F.col("kind") == "email").cast("int"),
        "is_ip": (F.col("kind") == "ip").cast("int"),
        "is_card": (F.col("kind") == "card").cast("int"),
        "digits": F.least(F.length(digits), F.lit(20)),
        "groups": F.least(count("[0-9]+"), F.lit(8)),
        "letters": F.least(count(r"\p{L}+"), F.lit(8)),
        "brackets": count(r"[(\[]"),
        "stops": F.least(count(r"\."), F.lit(5)),
        "blanks": F.least(count(r"\s"), F.lit(5)),
        "luhn": ((F.col("kind") == "card") & (digits != "") & F.call_function("luhn_check", digits)).cast("int"),
        "octets": match.rlike(rf"^{OCTET}(?:[^0-9]+{OCTET}){{3}}$").cast("int"),
        "named": F.col("before").rlike(NAMING).cast("int"),
        "joined_before": F.col("before").rlike(r"[\p{L}0-9=:/\"]$").cast("int"),
        "joined_after": F.col("after").rlike(r"[\p{L}0-9=/\"]").cast("int"),
    }


def loosely_written(matches: DataFrame) -> DataFrame:
    """Exact matches as people write them who avoid the exact format, in place of ``match``.

    Signs are written out, separators change and the country's prefix goes; which of the forms
    a match takes depends on its hash.
    """
    form = F.pmod(F.xxhash64("match", F.lit("form")), F.lit(2))
    written, match = F.when(form == 0, F.lit(" (at) ")).otherwise("[at]"), F.col("match")
    stop = F.when(form == 0, F.lit(" (dot) ")).otherwise(".")
    email = F.concat_ws("", F.split_part(match, F.lit("@"), F.lit(1)), written, F.replace(F.split_part(match, F.lit("@"), F.lit(2)), F.lit("."), stop))
    local = F.regexp_replace(match, r"^\+[0-9]{1,3}[ ./-]+|^\+", "")
    loose = (
        F.when(F.col("kind") == "email", email)
        .when(F.col("kind") == "ip", F.replace(match, F.lit("."), F.when(form == 0, F.lit("[.]")).otherwise(",")))
        .when(F.col("kind") == "card", F.regexp_replace(match, "[ -]", "."))
        .otherwise(F.when(form == 0, F.regexp_replace(local, "[ .-]+", "-")).otherwise(local))
    )
    return matches.withColumn("match", loose)


def train(candidates: DataFrame, names: list[str]) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees that tell confirmed candidates from others, with a threshold.

    Candidates that overlap an exact match are confirmed, and so are loosely written exact
    matches. All of them count: they are summed per combination of features first, of which
    there are few. A combination that is confirmed as often as not counts as confirmed, since
    what is not confirmed may be personal data too. The threshold is the lowest that keeps
    ``PRECISION`` on the fifth of the candidates that the trees have not seen. Without
    confirmed and other candidates there is nothing to learn, and no model.
    """
    unseen = (F.pmod(F.xxhash64("match"), F.lit(5)) == 0).alias("unseen")
    tallied = candidates.groupBy(*names, unseen).agg(F.count_if("confirmed").alias("yes"), F.count_if(~F.col("confirmed")).alias("no"))
    no = F.when(F.col("no") > F.col("yes"), F.col("no")).otherwise(0)
    labels = [F.struct(F.lit(label).alias("label"), n.cast("double").alias("weight")) for label, n in ((1.0, F.col("yes")), (0.0, no))]
    examples = tallied.select(*names, "unseen", F.inline(F.array(*labels))).where("weight > 0")
    examples = saved(VectorAssembler(inputCols=names, outputCol="features").transform(examples).select("features", "label", "unseen", "weight").coalesce(1))
    seen = examples.where("not unseen")
    if seen.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, weightCol="weight", seed=1).fit(seen)
    chance = F.floor(vector_to_array("probability")[1] * 100).alias("chance")
    judged = model.transform(examples.where("unseen")).groupBy(chance).agg(F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("right"))
    best, every, right = None, 0.0, 0.0
    for row in sorted(judged.collect(), key=lambda r: -r["chance"]):
        every, right = every + row["all"], right + row["right"]
        if row["chance"] >= 50 and right >= PRECISION * every:
            best = row["chance"] / 100
    return (model, best) if best is not None else None


def first_of_overlapping(chosen: DataFrame) -> DataFrame:
    """Candidates (_row, start, end, kind) that overlap no earlier one that is kept itself.

    ``_apart`` is true for those that overlap no earlier one at all; each of them begins a
    chain, which is settled by itself.
    """
    order = Window.partitionBy("_row").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = chosen.withColumn("_chain", F.count_if("_apart").over(order))
    span = F.struct("start", (-F.col("end")).alias("less"), "kind", "end")
    chains = chained.groupBy("_row", "_chain").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    first = F.slice("spans", 1, 1)
    kept = F.aggregate(F.slice("spans", 2, F.size("spans")), first, lambda a, s: F.when(F.element_at(a, -1)["end"] <= s["start"], F.array_append(a, s)).otherwise(a))
    return chains.select("_row", F.inline(kept))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the spans of personal data in every whole text.

    ``exact`` and ``spans`` are arrays of (start, kind_order, end, kind) in that order;
    positions count characters from 0, the end is exclusive. ``exact`` has the matches of
    the exact patterns: the leftmost that do not overlap, per kind, if the kind's check
    holds. ``spans`` has these and the candidates that the trees select; a selected one
    overlaps no exact match, and no selected one before it. Existing columns of these
    names are replaced. A null text is empty, and repeated rows stay separate.
    """
    others = [c for c in docs.drop("exact", "spans").columns if c != text]
    made = features()
    found = located_matches(docs.select(F.struct(F.lit(0).alias("_of"), *others).alias("_doc"), text), text)
    found = saved(found.withColumn("confirmed", overlaps_exact()).withColumns({k: F.when(~F.col("exact"), v) for k, v in made.items()}))
    loose = found.where("not exact")
    kept = found.where("kind is null or exact").select("_row", "_doc", "start", "end", "kind", "exact")
    rewritten = loosely_written(found.where("exact")).withColumn("confirmed", F.lit(True)).withColumns(made)
    trained = train(loose.unionByName(rewritten), list(made))
    if trained:
        model, threshold = trained
        scored = model.transform(VectorAssembler(inputCols=list(made), outputCol="features").transform(loose.where("not confirmed")))
        earlier = Window.partitionBy("_row").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
        chosen = scored.where(vector_to_array("probability")[1] >= threshold).withColumn("_reached", F.max("end").over(earlier))
        selected = first_of_overlapping(chosen.withColumn("_apart", F.coalesce(F.col("_reached") <= F.col("start"), F.lit(True))))
        kept = kept.union(selected.select("_row", F.lit(None).cast(found.schema["_doc"].dataType), "start", "end", "kind", F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("kind_order")
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order, "end", "kind"))
    return (
        kept.groupBy("_row")
        .agg(
            F.first("_doc", ignorenulls=True).alias("_doc"),
            F.array_sort(F.collect_list(F.when(F.col("exact"), span))).alias("exact"),
            F.array_sort(F.collect_list(span)).alias("spans"),
        )
        .select("_doc.*", "exact", "spans")
        .drop("_of")
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

"""Finding personal data by bootstrapping from seed entities, with built-in functions only.

Well-formed e-mail addresses, IP addresses, card and phone numbers are the seeds. The words around
a mention make its patterns, and patterns and values form a graph. Each pass scores the patterns by
the known values that they hold, and the trusted ones vouch for their other values, which count as
evidence in the next pass (Agichtein and Gravano 2000; Batista et al. 2015).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.llm.staging import Stage, staging
from fitmill.llm.words import select_id_and_text
from fitmill.operators.joins import lookup_join
from fitmill.sources.workspace import checkpoint_frame

# Possessive loops that start only where a run starts keep matching linear and off the stack.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_ADDRESS = (
    r"[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
)
_NUMBER = r"[+(]?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+\w*+"
_CODE = r"(?=[A-Za-z_-]*+[0-9])[\w-]{6,}+"
IDENTIFIER_REGEX = rf"(?<![\w.%+-])(?:{_ADDRESS}|{_NUMBER}|{_CODE})"
_ADDRESS_MARKER = r"@|[\[(]at[\])]"

CONTEXT_CHARS = 60
# What a pattern's values of another kind and its unknown values count against it.
CONFLICT_WEIGHT = 2.0
UNKNOWN_WEIGHT = 0.25
_DOCUMENT_KEY = ("id", "text_hash")


def find_personal_data(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    extra_seeds: DataFrame | None = None,
    min_confidence: float = 0.75,
    passes: int = 3,
) -> DataFrame:
    """For every row: ``key`` and ``spans``, each (start, end, kind, is_base, confidence).

    Offsets count code points, the end is exclusive, and spans are sorted by start. Base spans are
    the leftmost, non-overlapping matches of each of ``SEED_SHAPES`` that pass their kind's test.
    The others are learnt: identifiers that overlap no base span and that a trusted pattern holds
    somewhere in the corpus. ``extra_seeds`` (kind, value) adds known identifiers of any kind.

    A null or empty text has no spans, and a long one is searched to its end. Repeated rows and rows
    without an id get their spans like any other, and copies add no evidence. Between equally
    supported kinds, the last in alphabetical order wins. No rows give no rows. Other columns are
    ignored, whatever their names.
    """
    rows = select_id_and_text(docs, key, text).withColumn(
        "text_hash", F.xxhash64("text")
    )
    with staging(docs.sparkSession) as stage:
        mentions = stage(_extract_mentions(rows))
        base = mentions.filter("kind is not null")
        seeds = base.select("kind", "value")
        if extra_seeds is not None:
            seeds = seeds.union(extra_seeds.select("kind", "value").dropna())
        known = _bootstrap(mentions, seeds, min_confidence, passes, stage)
        unnamed = mentions.filter("kind is null").drop("kind")
        learnt = lookup_join(unnamed, known, "value", "id").filter("kind is not null")
        found = base.withColumns(
            {"confidence": F.lit(1.0), "is_base": F.lit(True)}
        ).unionByName(learnt.withColumn("is_base", F.lit(False)))
        span = F.struct("start", "end", "kind", "is_base", "confidence")
        spans = checkpoint_frame(
            found.groupBy(F.struct(*_DOCUMENT_KEY).alias("document")).agg(
                F.sort_array(F.collect_list(span)).alias("spans")
            )
        )
    documents = rows.select("id", F.struct(*_DOCUMENT_KEY).alias("document"))
    return documents.join(spans, "document", "left").select(
        F.col("id").alias(key), F.coalesce("spans", F.array()).alias("spans")
    )


def _matches(rows: DataFrame) -> DataFrame:
    """Each match of every shape with its ``start``, ``end`` and the text before and after it."""
    shapes = {**SEED_REGEXES, "identifier": IDENTIFIER_REGEX}
    searched = rows.filter(F.col("text").rlike(f"[0-9]|{_ADDRESS_MARKER}")).withColumns(
        {
            name: F.regexp_extract_all("text", F.lit(shape), 0)
            for name, shape in shapes.items()
        }
    )
    per_shape = [
        F.struct(
            F.lit(name).alias("shape"),
            F.col(name).alias("value"),
            F.when(F.size(name) > 0, F.split("text", shape)).alias("before"),
        )
        for name, shape in shapes.items()
    ]
    cut = searched.select(*_DOCUMENT_KEY, F.inline(F.array(*per_shape))).filter(
        "before is not null"
    )
    cut = cut.withColumn("after", F.slice("before", 2, F.size("value")))
    pieces = cut.select(
        *_DOCUMENT_KEY, "shape", F.posexplode(F.arrays_zip("before", "value", "after"))
    )
    matches = pieces.filter("col.value is not null").select(
        *_DOCUMENT_KEY,
        "shape",
        "pos",
        "col.value",
        (F.length("col.before") + F.length("col.value")).alias("advance"),
        F.right("col.before", F.lit(CONTEXT_CHARS)).alias("before"),
        F.left("col.after", F.lit(CONTEXT_CHARS)).alias("after"),
    )
    once = matches.distinct().repartition(*_DOCUMENT_KEY)
    end = F.sum("advance").over(
        Window.partitionBy(*_DOCUMENT_KEY, "shape").orderBy("pos")
    )
    return once.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )


def _extract_mentions(rows: DataFrame) -> DataFrame:
    """The seed mentions with their ``kind``, and the other identifiers without one."""
    shape = F.col("shape")
    named = _matches(rows).withColumn(
        "kind", F.when(_is_valid(shape, F.col("value")), shape)
    )
    is_seed = F.col("kind").isNotNull()
    document = Window.partitionBy(*_DOCUMENT_KEY)
    seeds_reach = F.max(F.when(is_seed, F.col("end"))).over(document.orderBy("start"))
    next_seed = F.min(F.when(is_seed, F.col("start"))).over(
        document.orderBy(F.desc("start"))
    )
    touches_seed = (seeds_reach > F.col("start")) | (next_seed < F.col("end"))
    mentions = named.filter(is_seed | (shape == "identifier")).withColumn(
        "touches", touches_seed
    )
    return mentions.filter(is_seed | ~F.coalesce("touches", F.lit(False))).select(
        *_DOCUMENT_KEY,
        "start",
        "end",
        "kind",
        "value",
        _context_patterns().alias("patterns"),
    )


def _is_valid(shape: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts_fit = F.forall(
        F.split(value, r"\."), lambda part: part.try_cast("double") <= 255
    )
    return (
        F.when(shape == "ip", parts_fit)
        .when(shape == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(shape == "phone", F.length(digits).between(8, 15))
        .otherwise(shape == "email")
    )


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, from_right: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(from_right % 2 == 1, doubled).otherwise(digit).try_cast("int")

    worths = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(worths, F.lit(0), lambda total, more: total + more) % 10 == 0


def _context_patterns() -> Column:
    """A mention's contexts, such as "reach <address>" or "call me <number>"."""
    value = F.col("value")
    slot = (
        F.when(value.rlike(_ADDRESS_MARKER), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )

    def word(side: str, place: int) -> Column:
        words = F.regexp_extract_all(F.lower(side), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.try_element_at(words, F.lit(place))

    contexts = F.array(
        F.array(word("before", -1), slot),
        F.array(word("before", -2), word("before", -1), slot),
        F.array(word("before", -1), slot, word("after", 1)),
        F.array(slot, word("after", 1), word("after", 2)),
    )
    complete = F.filter(contexts, lambda context: F.forall(context, F.isnotnull))
    return F.transform(complete, lambda context: F.array_join(context, " "))


def _bootstrap(
    mentions: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    passes: int,
    stage: Stage,
) -> DataFrame:
    """``value``, ``kind`` and ``confidence`` of the seeds and of all that is learnt from them."""
    edges = stage(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    certain = F.max("kind").alias("kind"), F.lit(1.0).alias("confidence")
    known = seeds = stage(seeds.groupBy("value").agg(*certain))
    for _ in range(passes):
        graph = lookup_join(edges, known, "value", "pattern")
        trusted = stage(
            _score_patterns(graph).filter(F.col("confidence") >= min_confidence)
        )
        vouched = lookup_join(edges, trusted, "pattern", "value").filter(
            "kind is not null"
        )
        claims = seeds.unionByName(vouched.drop("pattern")).groupBy("value")
        best = claims.agg(F.max(F.struct("confidence", "kind")).alias("best"))
        known, known_before = (
            stage(best.select("value", "best.kind", "best.confidence")),
            known,
        )
        if known.count() == known_before.count():
            break
    return known


def _score_patterns(graph: DataFrame) -> DataFrame:
    """Each pattern's likeliest ``kind`` and its ``confidence``, which few values keep low."""
    by_kind = graph.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"),
        F.count_if(F.col("kind").isNull()).alias("unknown"),
    )
    support = F.max("support")
    doubt = (
        1
        + CONFLICT_WEIGHT * (F.sum("support") - support)
        + UNKNOWN_WEIGHT * F.sum("unknown")
    )
    return by_kind.groupBy("pattern").agg(
        F.max(F.struct("support", "kind"))["kind"].alias("kind"),
        (support / (support + doubt)).alias("confidence"),
    )

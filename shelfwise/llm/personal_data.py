"""Personal data in texts: fixed forms first, then identifiers learned from their contexts.

Email addresses, IP addresses, payment cards and phone numbers have fixed forms
and are the seeds.  The words beside them are lexical patterns.  Seeds, other
identifier-like words and patterns make up a graph, scored in rounds: a pattern
is as good as the instances it stands beside, an instance as good as its
patterns.  Words beside patterns that stay near the seeds' own score are
identifiers of kind ``id``; those learned in one round support further patterns
in the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import ROW_KEY, join_on_row_key, lower_ascii, pattern_places, with_row_key
from shelfwise.sources.tables import materialise

KINDS = ["email", "ip", "card", "phone", "id"]

# The possessive forms match what plain greedy ones would, without trying any place twice,
# so that a very long word or number costs time in proportion to its length.
_LOCAL = "A-Za-z0-9._%+-"
_FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?=[0-9][\x20-]?[0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "id": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+",
}
# Text that every match of a form contains, to pass over documents without any.
_SIGNS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]{2}|[0-9][\x20-][0-9]", "phone": r"\+[0-9]", "id": r"[0-9]"}

_CONTEXT = 48  # characters on either side of a find in which its neighbouring words are looked for


def _luhn(digits: Column) -> Column:
    """Whether a string of digits carries a valid check digit."""
    backwards = F.reverse(digits)
    values = F.transform(F.sequence(F.lit(0), F.char_length(digits) - 1), lambda i: (
        F.substr(backwards, i + 1, F.lit(1)).cast("int") * (i % 2 + 1)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.char_length(digits)
    part = lambda p: F.ltrim(p, F.lit("0"))
    small = F.forall(F.split(found, r"\."), lambda p: (F.char_length(part(p)) <= 3)
                     & (F.coalesce(F.substr(part(p), F.lit(1), F.lit(3)).try_cast("int"), F.lit(0)) <= 255))
    return (F.when(kind == "ip", small).when(kind == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(8, 15)).when(kind == "id", n >= 5).otherwise(True))


def _finds(docs: DataFrame) -> DataFrame:
    """Every valid find of every kind, with its place and the text around it."""
    text = F.col("text")

    def found(kind: str) -> Column:
        describe = lambda x: F.struct(
            F.lit(kind).alias("kind"), F.char_length(x["before"]).alias("gap"), x["found"].alias("found"),
            F.right(x["before"], F.lit(_CONTEXT)).alias("before"), F.left(x["after"], F.lit(_CONTEXT)).alias("after"))
        return F.when(text.rlike(_SIGNS[kind]), F.transform(pattern_places(text, _FORMS[kind]), describe))

    finds = (with_row_key(docs.select("doc_id", "text"))
             .select(*ROW_KEY, F.posexplode(F.flatten(F.array_compact(F.array(*map(found, KINDS))))).alias("_at", "_find"))
             .select(*ROW_KEY, "_at", "_find.*").distinct())  # repeated rows repeat their finds
    so_far = Window.partitionBy(*ROW_KEY, "kind").orderBy("_at")
    length = F.char_length("found")
    return (finds.withColumn("end", F.sum(F.col("gap") + length).over(so_far))
            .withColumn("start", F.col("end") - length).filter(_valid(F.col("kind"), F.col("found")))
            .drop("gap", "_at"))


def _patterns() -> Column:
    """The word before and the word after a find, each a pattern; none at the ends of a text."""
    words = lambda side: F.regexp_extract_all(lower_ascii(F.col(side)), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    left, right = F.try_element_at(words("before"), F.lit(-1)), F.try_element_at(words("after"), F.lit(1))
    return F.array_compact(F.array(F.concat(left, F.lit(" _")), F.concat(F.lit("_ "), right)))


def pattern_scores(seeds: DataFrame, others: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.8) -> DataFrame:
    """(pattern, score, n_known, reports) after ``rounds`` rounds over the graph of patterns and instances.

    A seed scores 1.  A pattern scores the mean of its distinct instances with
    one of score 0 added, so that a pattern seen once is not trusted.  It
    reports identifiers if it scores ``min_score`` or more and as many as
    ``min_seeds`` of its instances do (n_known).  An instance that is no seed
    scores the mean of its patterns, or as the best pattern that reports it.
    """
    edges = lambda finds, start: (finds.select(F.explode(_patterns()).alias("pattern"), F.col("found").alias("instance"),
                                               F.lit(start).alias("start")).distinct())
    graph = materialise(edges(seeds, 1.0).unionByName(edges(others, 0.0)), "identifier-graph")

    def patterns(scored: DataFrame) -> DataFrame:
        return (scored.groupBy("pattern").agg((F.sum("score") / (F.count("score") + 1)).alias("score"),
                                              F.count(F.when(F.col("score") >= min_score, 1)).alias("n_known"))
                .withColumn("reports", (F.col("score") >= min_score) & (F.col("n_known") >= min_seeds)))

    scores = patterns(graph.withColumn("score", F.col("start")))
    for _ in range(rounds - 1):
        instances = (graph.filter("start = 0").join(scores, "pattern").groupBy("instance")
                     .agg(F.greatest(F.avg("score"), F.max(F.when(F.col("reports"), F.col("score")))).alias("learned")))
        scores = patterns(graph.join(instances, "instance", "left").withColumn("score", F.greatest(
            "start", F.when(F.col("start") == 0, F.coalesce("learned", F.lit(0.0))))))
    return scores


def identifier_spans(docs: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.8) -> DataFrame:
    """(doc_id, _text_hash, kind, start, end) of all personal data found.

    Places are characters from 0, the end exclusive.  The four fixed kinds are
    found leftmost first without overlap within a kind.  Words with five digits
    or more outside them become kind ``id`` when, after ``rounds`` rounds of
    scoring, a pattern beside them scores ``min_score`` or more and stands
    beside at least ``min_seeds`` different seeds or identifiers learned in
    earlier rounds.  Repeated rows give one set of spans; null and empty texts
    give none.
    """
    finds = materialise(_finds(docs), "identifier-finds")
    # an identifier-like word that overlaps a seed is part of that seed
    nearby = Window.partitionBy(*ROW_KEY).orderBy("start", "end", "kind")
    seed = F.col("kind") != "id"
    reach = F.max(F.when(seed, F.col("end"))).over(nearby.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(seed, F.col("start"))).over(nearby.rowsBetween(1, Window.unboundedFollowing))
    others = (finds.withColumn("_reach", reach).withColumn("_ahead", ahead)
              .filter("kind = 'id' and coalesce(_reach, 0) <= start and coalesce(_ahead, end) >= end"))
    good = pattern_scores(finds.filter(seed), others, rounds, min_seeds, min_score).filter("reports")
    place = [*ROW_KEY, "kind", "start", "end"]
    learned = (others.select(*place, F.explode(_patterns()).alias("pattern"))
               .join(good, "pattern", "left_semi").select(*place).distinct())
    return finds.filter(seed).select(*place).unionByName(learned)


def personal_data(docs: DataFrame, **learning) -> DataFrame:
    """Per document, the number of finds of each fixed kind and all spans.

    Returns doc_id, n_email, n_ip, n_card, n_phone, ``base_spans`` (the fixed
    kinds) and ``spans`` (with the learned ones), each ``kind:start:end``
    joined by commas, by kind and then start.  Every row gets a result;
    ``learning`` goes to ``identifier_spans``.
    """
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    spans = identifier_spans(docs, **learning)
    found = spans.groupBy(*ROW_KEY).agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in KINDS[:-1]],
        F.array_sort(F.collect_list(F.struct(order.alias("o"), "start", "end", "kind"))).alias("_all"))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    joined = join_on_row_key(with_row_key(docs.select("doc_id", "text")).drop("text"), found)
    return joined.select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS[:-1]],
        F.coalesce(F.array_join(F.transform(F.filter("_all", lambda s: s["kind"] != "id"), text), ","), F.lit("")).alias("base_spans"),
        F.coalesce(F.array_join(F.transform("_all", text), ","), F.lit("")).alias("spans"))

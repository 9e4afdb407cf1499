"""Personal data in whole texts: fixed forms, and identifiers found by the words they stand behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.tables import join_groups, written

#: Base kinds in the order of their spans. Repetitions give nothing back, so long runs need no stack or retries.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word or key: the lexical pattern, of so many characters at most.
_WORD, _WORD_LENGTH = r"[\p{L}_-]{2,40}+(?:[=:]\x20?|\x20)", 42
#: An unknown instance: numbers in groups such as (030) 123 4567, or a token with digits.
_NUMBER = r"(?:\([0-9]++\)|[0-9]++(?:-[0-9]++)*+)(?!\.?[A-Za-z0-9_@+-])"
_TOKEN = r"[A-Za-z0-9+][A-Za-z0-9._@+-]*[0-9][A-Za-z]*+(?:[._@+-]++[A-Za-z]++)*+"
_CONTEXT = rf"({_WORD})({_NUMBER}(?:[\x20/]{_NUMBER})++|{_TOKEN})"
#: Only unknown instances of this length or more are taken for identifiers.
SHORTEST_IDENTIFIER = 6
#: A pattern is trusted when this share of its different instances is known, and so many of them.
TRUSTED_SCORE, TRUSTED_INSTANCES = 0.8, 5


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(_digits(hit)), ""), lambda d, k: F.when(
        k % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(F.filter(doubled, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0


VALID = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: F.forall(F.split(hit, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda hit: (F.length(_digits(hit)) <= 19) & _luhn(hit),
    "phone": lambda hit: F.length(_digits(hit)).between(8, 15),
}
#: What a text must have for a kind to occur at all.
_NEEDS = {
    "email": lambda text: text.contains("@"),
    "ip": lambda text: text.rlike(r"[0-9]\.[0-9]"),
    "card": lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"),
    "phone": lambda text: text.contains("+"),
}
_SPANS = "array<struct<start:int,end:int,hit:string>>"
_PLACED = "array<struct<start:int,end:int,hit:string,before:string>>"


def matches(text: Column, pattern: str, needed: Column) -> Column:
    """All matches of ``pattern`` from the left, as (start, end, hit, before) in characters; empty unless ``needed`` holds.

    ``before`` is the end of the text between the last match and this one, long enough for a word.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_PLACED).alias("found"))

    def step(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        return F.struct(end.alias("at"), F.array_append(so_far["found"], F.struct(
            begin.alias("start"), end.alias("end"), pair["hit"].alias("hit"),
            F.right(pair["gap"], F.lit(_WORD_LENGTH)).alias("before"))).cast(_PLACED).alias("found"))

    pairs = F.transform(hits, lambda hit, k: F.struct(F.get(gaps, k).alias("gap"), hit.alias("hit")))
    return F.when(needed, F.aggregate(pairs, start, step, lambda end: end["found"])).otherwise(F.array().cast(_PLACED))


def _base_spans(kind: str, text: Column) -> Column:
    return F.filter(matches(text, PATTERNS[kind], _NEEDS[kind](text)), lambda span: VALID[kind](span["hit"]))


def _shown(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """Patterns whose instances are mostly known, from edges (pattern, instance, known).

    At first the seeds are known.  Instances behind trusted patterns become
    known to all other patterns, which may then be trusted too, until no
    pattern is added.  A pattern's own unknown instances never speak for it.

    Columns: pattern, instances, known_instances.
    """
    edges = written(edges.groupBy("pattern", "instance").agg(F.max("known").alias("known")), "pii-edges")
    patterns = written(edges.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("instances"), F.count_if("known").alias("seeds")), "pii-patterns")
    # Only identifiers behind several patterns carry trust from one to another.
    new = edges.where(~F.col("known") & (F.length("instance") >= SHORTEST_IDENTIFIER)).drop("known")
    shared = new.groupBy("instance").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    links = written(join_groups(new, shared, ["instance"], "holders").where("holders is not null"), "pii-links")
    linked = written(links.groupBy("pattern").agg(F.count(F.lit(1)).alias("links")), "pii-linked")

    def trusted(known: Column) -> Column:
        return (known >= TRUSTED_INSTANCES) & (known >= TRUSTED_SCORE * F.col("instances"))

    found = written(patterns.where(trusted(F.col("seeds"))).withColumn("known_instances", F.col("seeds")), "pii-trusted")
    before, now = 0, found.count()
    while now > before:
        sources = linked.join(found.select("pattern"), "pattern")
        confirmed = join_groups(links, sources, ["pattern"], "links").where("links is not null") \
            .select("instance", "holders").distinct().withColumnRenamed("holders", "_rows")
        gained = join_groups(links, written(confirmed, "pii-confirmed"), ["instance"], "_rows").where("_rows is not null") \
            .groupBy("pattern").agg(F.count(F.lit(1)).alias("gained"))
        known = F.col("seeds") + F.coalesce("gained", F.lit(0))
        found = written(patterns.join(gained, "pattern", "left").where(trusted(known))
                        .select(*patterns.columns, known.alias("known_instances")), "pii-trusted")
        before, now = now, found.count()
    return found.drop("seeds")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text; a null text counts as empty.

    Emails, addresses, card and phone numbers are found by their form.  They
    are the seeds: the words they follow become patterns, scored over the
    whole table, and other numbers and tokens with digits behind trusted
    patterns are added as kind ``id``.  These in turn make other words trusted
    that mostly stand before them.  Rows with equal ids are searched each for
    itself.

    Columns: id_col, one list of (start, end, hit) for each base kind and ``id``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    found = base.select(
        "_id", F.when(F.col("_text").rlike("[0-9]"), F.xxhash64("_text")).alias("_same"),
        *(_base_spans(kind, F.col("_text")).alias(kind) for kind in PATTERNS),
        matches(F.col("_text"), _CONTEXT, F.col("_text").rlike("[0-9]")).alias("_near"))
    found = written(found, "pii-spans")
    spans = F.concat(*PATTERNS)
    seeds = found.select(F.explode(spans).alias("seed")).select(
        F.lower(F.regexp_extract("seed.before", f"{_WORD}$", 0)).alias("pattern"), F.col("seed.hit").alias("instance"),
        F.lit(True).alias("known")).where("pattern <> ''")
    near = found.select("_id", "_same", F.explode(F.filter("_near", lambda n: ~F.exists(spans, lambda b: (
        (b["start"] < n["end"]) & (b["end"] > n["start"] + F.length(F.regexp_extract(n["hit"], _CONTEXT, 1))))))).alias("_near"))
    left, instance = F.regexp_extract("_near.hit", _CONTEXT, 1), F.regexp_extract("_near.hit", _CONTEXT, 2)
    near = written(near.select(
        "_id", "_same", F.lower(left).alias("pattern"), instance.alias("instance"),
        F.struct((F.col("_near.start") + F.length(left)).alias("start"), F.col("_near.end").alias("end"),
                 instance.alias("hit")).alias("span")), "pii-contexts")
    good = trusted_patterns(seeds.unionByName(near.select("pattern", "instance", F.lit(False).alias("known")))).select("pattern")
    near = near.where(F.length("instance") >= SHORTEST_IDENTIFIER)
    sizes = near.groupBy("pattern").agg(F.count(F.lit(1)).alias("_rows")).join(good, "pattern")
    more = join_groups(near, sizes, ["pattern"], "_rows").where("_rows is not null") \
        .groupBy("_id", "_same").agg(F.array_sort(F.collect_set("span")).alias("id"))
    return found.join(more, ["_id", "_same"], "left").select(
        F.col("_id").alias(id_col), *(F.transform(kind, lambda s: F.struct(s["start"], s["end"], s["hit"])).alias(kind) for kind in PATTERNS),
        F.coalesce("id", F.array().cast(_SPANS)).alias("id"))


def shown_spans(*kinds: str) -> Column:
    """kind:start:end of all spans of the kinds, in the order given and then by start, joined by commas."""
    return F.array_join(F.concat(*(_shown(kind, F.col(kind)) for kind in kinds)), ",")

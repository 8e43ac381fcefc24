"""Personal data in texts: known formats, and identifiers that their context gives away.

Regular expressions find e-mail addresses, IP addresses, card numbers and phone numbers, and
assignments give away secrets. These seed a bootstrapped extraction: the words before and after an identifier are its lexical patterns,
and patterns and identifiers form a graph. In each round, the identifiers trusted so far give new
patterns, a pattern's confidence is the share of its occurrences that stand beside trusted
identifiers, and an identifier that no format knows is trusted as much as the best pattern beside
it. Rounds go on until the confidence of patterns settles. Identifiers beside confident patterns are
reported too.

Everything is built from DataFrame functions. Only texts with a digit or an at sign are searched for
identifiers, and the graph holds these only; how often a pattern occurs is counted in all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import join_checked, stage

# The look-behinds only spare attempts inside a run that has already failed from its start.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Other identifiers that a context may give away are runs with at least this many digits. Fewer are mostly
#: years, prices and counts.
DIGITS = 5
_IN_RUN = "A-Za-z0-9@._%+-"
#: What stands before a secret that is assigned to a name.
ASSIGNED = (r"(?i)(?:token|secret|passw(?:or)?d|passphrase|(?:api|access|private)[_ -]?key)[\"']?"
            r"\s{0,3}[:=]{1,2}\s{0,3}[\"']?$")
#: Different trusted identifiers that a pattern needs, its least confidence, and the growth of all patterns'
#: confidence together below which they have settled.
SUPPORT, CONFIDENCE, SETTLED = 3, 0.5, 0.001
#: Characters before and after an identifier in which the next word is looked for; longer words are no context.
REACH_BEFORE, REACH_AFTER = 40, 60


def matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from left to right as (start, stop, value), in characters."""
    # What lies between the matches gives their places.
    between = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m, k: F.struct(
        F.length(F.get(between, k)).alias("skip"), F.length(m).alias("size"), m.alias("value")))
    none = F.array().cast("array<struct<start:int,stop:int,value:string>>")

    def add(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + m["skip"]
        return F.struct((start + m["size"]).alias("at"), F.concat(so_far["out"], F.array(F.struct(
            start.alias("start"), (start + m["size"]).alias("stop"), m["value"].alias("value")))).alias("out"))
    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda end: end["out"])


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))) < 4) & F.forall(
            F.split(value, r"\."), lambda x: F.coalesce(x.try_cast("long"), F.lit(0)) <= 255)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(text: Column, place: int, kind: str, pattern: str) -> Column:
    return F.transform(F.filter(matches(text, pattern), lambda m: _is_valid(kind, m["value"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"),
        m["stop"].alias("stop"), m["value"].alias("value")))


def known_formats(text: Column) -> Column:
    """Spans (start, place of the kind in `FORMATS`, kind, stop, value) of all formats, in this order."""
    return F.array_sort(F.concat(*(_spans(text, place, kind, pattern) for place, (kind, pattern) in enumerate(FORMATS.items()))))


def _before(text: Column, start: Column) -> Column:
    low = F.greatest(start - REACH_BEFORE, F.lit(0))
    return F.substr(text, low + 1, start - low)


def _word_before(text: Column, start: Column) -> Column:
    # Brackets and the like are no words of their own.
    return F.lower(F.regexp_extract(_before(text, start), r"(\S*[\p{L}\p{N}]\S*)[^\p{L}\p{N}]*$", 1))


def _word_after(text: Column, stop: Column) -> Column:
    return F.lower(F.regexp_extract(F.substr(text, stop + 1, F.lit(REACH_AFTER)), r"^\S{0,20}\s{1,9}(\S{1,30})(?!\S)", 1))


def other_identifiers(digits: int) -> str:
    """Pattern of runs of letters, digits and marks with at least so many digits."""
    return rf"(?<![{_IN_RUN}])(?:[A-Za-z@._%+-]*+[0-9]){{{digits}}}[{_IN_RUN}]*+"


def _identifiers(texts: DataFrame, digits: int) -> DataFrame:
    """(row, copies, start, place, kind, stop, value, before, after) for each known or other identifier."""
    rows = stage(texts.select("row", "copies", "text", known_formats(F.col("text")).alias("spans")), "private_data")

    def apart(m: Column) -> Column:
        return ~F.exists("spans", lambda s: (s["start"] < m["stop"]) & (m["start"] < s["stop"]))
    other = F.transform(F.filter(matches(F.col("text"), other_identifiers(digits)), apart), lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(FORMATS)).alias("place"),
        F.when(_before(F.col("text"), m["start"]).rlike(ASSIGNED), F.lit("secret")).alias("kind"),
        m["stop"].alias("stop"), m["value"].alias("value")))
    each = rows.select("row", "copies", "text", F.explode(F.concat("spans", other)).alias("x"))
    return stage(each.select("row", "copies", "x.*", _word_before(F.col("text"), F.col("x.start")).alias("before"),
                             _word_after(F.col("text"), F.col("x.stop")).alias("after")), "private_data")


def _discovered(docs: DataFrame, text_col: str, found: DataFrame) -> DataFrame:
    """Identifiers without a known format beside a confident pattern, with the kind that it stands for.
    Occurrences are counted in all rows of `docs`, so copies of a text count each time."""
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("word")) for side in ("before", "after")))
    each = found.withColumn("pattern", F.explode(sides)).where("pattern.word != ''")
    edges = each.groupBy("pattern", "value").agg(F.sum("copies").alias("n"), F.max("kind").alias("known"))
    # Whatever the rounds come to trust, no other pattern can get enough support.
    patterns = stage(edges.groupBy("pattern").agg(F.count("*").alias("values"), F.sum("n").alias("near")).where(
        F.col("values") >= SUPPORT).select("pattern", "pattern.word", "near"), "private_data")
    words = docs.select(F.explode(F.split(F.lower(text_col), r"\s+")).alias("word")).groupBy("word").agg(F.count("*").alias("seen"))
    seen = join_checked(words, patterns.select("word"), "word", "left_semi", 64)
    patterns = patterns.join(seen, "word", "left").select("pattern", F.greatest("near", "seen").alias("occurrences"))
    edges = stage(edges.join(patterns, "pattern"), "private_data")
    certain = F.max(F.col("known").isNotNull().cast("double"))
    trust = edges.groupBy("value").agg(F.max("known").alias("kind"), certain.alias("trust"))
    reached, grown = 0.0, 1.0
    while grown > SETTLED:  # trust never falls, so confidence only grows, and to 1 for each pattern at most
        trusted = F.col("trust") >= CONFIDENCE
        scores = edges.join(trust, "value").groupBy("pattern").agg(
            F.count_if(trusted).alias("support"), F.mode(F.when(trusted, F.col("kind")), deterministic=True).alias("guess"),
            (F.sum(F.col("n") * F.col("trust")) / F.max("occurrences")).alias("confidence"))
        scores = stage(scores.where(F.col("support") >= SUPPORT).select("pattern", F.struct("confidence", "guess").alias("score")), "private_data")
        total = scores.agg(F.sum("score.confidence")).first()[0] or 0.0
        reached, grown = total, total - reached
        trust = edges.join(scores, "pattern", "left").groupBy("value").agg(
            F.coalesce(F.max("known"), F.max("score")["guess"]).alias("kind"),
            F.greatest(certain, F.max("score")["confidence"]).alias("trust"))
    good = scores.where(F.col("score.confidence") >= CONFIDENCE)
    new = each.where("kind is null").join(good, "pattern").groupBy("row", "start", "place", "stop", "value").agg(F.max("score").alias("score"))
    return new.select("row", "start", "place", F.col("score.guess").alias("kind"), "stop", "value")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in capitals and angle brackets."""
    def add(so_far: Column, s: Column) -> Column:
        new = F.array(F.substr(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.struct(F.greatest(so_far["at"], s["stop"]).alias("at"),
                        F.when(s["start"] >= so_far["at"], F.concat(so_far["out"], new)).otherwise(so_far["out"]).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate(spans, start, add, lambda end: F.concat(F.array_join(end["out"], ""), F.substr(text, end["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def find_private_data(docs: DataFrame, text_col: str = "text", digits: int = DIGITS) -> DataFrame:
    """All columns of `docs` with `base_spans` (known formats) and `spans` (these, assigned secrets and what
    contexts give away), which replace columns of these names. Only runs with at least `digits` digits can
    be secrets or be given away.

    Spans are (start, place, kind, stop, value) in ascending order; places in the text count
    characters, and `stop` is exclusive. Null and empty texts have none. Equal texts have
    equal spans, and an empty table gives an empty one."""
    kept = [c for c in docs.columns if c not in ("base_spans", "spans")]
    texts = docs.where(F.col(text_col).rlike("[0-9@]")).select(F.xxhash64(text_col).alias("row"), F.col(text_col).alias("text"))
    texts = texts.groupBy("row").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    found = _identifiers(texts, digits)
    new = _discovered(docs, text_col, found)
    everything = found.where("kind is not null").select("row", "start", "place", "kind", "stop", "value").unionByName(new)
    span = F.struct("start", "place", "kind", "stop", "value")
    spans = stage(everything.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found")), "private_data")
    spans = spans.withColumnRenamed("row", "private_row").withColumnRenamed("found", "private_found")
    rows = docs.select(*kept, F.xxhash64(text_col).alias("private_row"))
    joined = join_checked(rows, spans, "private_row", "left", 64 + 96 * F.size("private_found"))
    all_spans = F.coalesce("private_found", F.array().cast("array<struct<start:int,place:int,kind:string,stop:int,value:string>>"))
    return joined.select(*kept, F.filter(all_spans, lambda s: s["place"] < len(FORMATS)).alias("base_spans"), all_spans.alias("spans"))

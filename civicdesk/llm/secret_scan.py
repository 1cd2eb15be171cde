"""Secrets in texts: fixed patterns, and strings that look drawn at random.

Three patterns come first: a value assigned to a name like ``password`` or
``api_key``, an access key id, and a long hexadecimal string. Then two Markov
models of characters, one of random strings and one of ordinary identifiers, are
compared: a long unbroken token is a ``random`` secret when the mean log-likelihood
ratio of its character pairs exceeds ``margin``.

Both models are trained on labelled samples from the documents: what the patterns
find is random, long words without digits are ordinary, as are the words of ``ORDINARY``, so that a single
document is searched like a large table. Where a sample has
few pairs, random strings default to equal chances for all characters, ordinary
words to how common a character is in them.

Everything is SQL expressions. Positions are in characters from 0, ends exclusive.
NULL and empty texts have no spans. Each row is searched on its own, however often it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicdesk.llm.shared import Stage

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEXADECIMAL = r"[0-9a-f]{32,}"  # the same as longer runs that have 32 characters at least
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
SIZE = len(ALPHABET) + 1
#: Parts of ordinary identifiers, learnt from besides the documents.
ORDINARY = """
    account_number address application argument background button_color calculate category character collection column_name
    command component configuration connection content_type controller created_at current_user customer database default_value
    description directory document download element environment exception expression extension filename first_name function
    generate handler identifier image_height implementation index information initialize instance interface language last_modified
    library location manager maximum message method minimum network notification object operation option order_status organization
    original output package parameter password permission position previous process product property protocol provider quantity
    reference register repository request_header resource response result schedule section selected sequence service session
    settings source_path standard statement storage structure subscription target template temporary timestamp transaction
    transform translation update_time username validate variable version visibility window_width
""".split()
KINDS = ("assign", "access", "hex", "random")

SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def spans_of(text: Column, pattern: str, kind: str, keep) -> Column:
    """Matches of ``pattern``, leftmost first and without overlap, for which ``keep(match)`` holds.

    The text between matches has what SQL doesn't tell, their places.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(found.alias("value"), F.transform(F.slice(between, 1, F.size(found)), F.length).alias("gap"))
    number = F.lit(KINDS.index(kind))

    def add(done, part):
        start = done["at"] + part["1"]
        end = start + F.length(part["0"])
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"), part["0"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))
    placed = F.aggregate(F.transform(parts, lambda p: F.struct(p["value"].alias("0"), p["gap"].alias("1"))), begin, add, lambda d: d["spans"])
    return F.when(text.rlike(pattern), F.filter(placed, keep)).otherwise(F.array().cast(SPAN))


def pattern_spans(text: Column) -> Column:
    value = lambda s: F.regexp_extract(s["value"], ASSIGN, 2)
    return F.array_sort(F.concat(
        spans_of(text, ASSIGN, "assign", lambda s: F.length(value(s)) >= 8),
        spans_of(text, ACCESS, "access", lambda s: F.length(s["value"]) >= 16),
        spans_of(text, HEXADECIMAL, "hex", lambda s: F.lit(True)),
    ))


def _pair_number(token: Column, i: Column) -> Column:
    at = lambda k: F.position(F.substring(token, k, F.lit(1)), F.lit(ALPHABET))
    return at(i) * SIZE + at(i + 1)


def _pairs(tokens: DataFrame) -> DataFrame:
    """Counts of character pairs over ``tokens(token)``."""
    numbers = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: _pair_number(F.col("token"), i))
    return tokens.where("length(token) > 1").select(F.explode(numbers).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))


def chosen(sample: int, rows: int) -> Column:
    """Whether a document is among about ``sample`` of ``rows``, by hash; all of them, if there are no more."""
    return F.xxhash64("doc_id", F.length("text")).bitwiseAND(2**53 - 1) < int(min(1.0, sample / max(rows, 1)) * 2**53)


def train_ratios(found: DataFrame, stage: Stage, sample: int) -> DataFrame:
    """One row with ``ratios``: for each pair of characters, log P(random) - log P(ordinary), by first character."""
    values = F.transform("spans", lambda s: F.regexp_extract(s["value"], "[A-Za-z0-9+/_=-]+$", 0))
    labelled = found.where("size(spans) > 0")
    random = labelled.where(chosen(sample, labelled.count())).select(F.explode(values).alias("token"))
    words = F.regexp_extract_all(F.col("text"), F.lit("[A-Za-z_-]{6,}"), F.lit(0))
    ordinary = found.where("size(spans) = 0").select(F.explode(words).alias("token")).unionAll(
        found.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ORDINARY))).alias("token")))
    pairs = found.sparkSession.range(SIZE * SIZE).select(F.col("id").cast("int").alias("pair"))
    counts = pairs.join(_pairs(random).withColumnRenamed("n", "random"), "pair", "left").join(
        _pairs(ordinary).withColumnRenamed("n", "ordinary"), "pair", "left").fillna(0)
    counts = counts.select("*", F.floor(F.col("pair") / SIZE).alias("first"), (F.col("pair") % SIZE).alias("second"))
    firsts = counts.groupBy("first").agg(F.sum("random").alias("all_random"), F.sum("ordinary").alias("all_ordinary"))
    total = F.sum(F.sum("ordinary")).over(Window.partitionBy())  # one row per character
    usual = counts.groupBy("second").agg(((F.sum("ordinary") + 1) / (total + SIZE)).alias("usual"))
    chance = lambda n, of, weight, otherwise: F.log((F.col(n) + weight * otherwise) / (F.col(of) + weight))
    ratio = chance("random", "all_random", 60.0, F.lit(1 / SIZE)) - chance("ordinary", "all_ordinary", 6.0, F.col("usual"))
    rated = counts.join(firsts, "first").join(usual, "second").select("pair", ratio.alias("ratio"))
    return stage.keep(rated.agg(F.transform(F.array_sort(F.collect_list(F.struct("pair", "ratio"))), lambda p: p["ratio"]).alias("ratios")), "ratios")


def find_secrets(docs: DataFrame, *, margin: float = 0.7, sample: int = 2_000) -> DataFrame:
    """``(doc_id, spans, found)`` per row of ``docs(doc_id, text)``: the patterns' spans, and those that the models add.

    The models learn from about ``sample`` documents with a pattern's span, and from those without among as many of all.
    """
    stage = Stage(docs.sparkSession, "secrets")
    text = F.coalesce("text", F.lit(""))
    # Only documents with a span or a long token are read again; the others are done.
    searched = docs.select("doc_id", text.alias("text")).withColumn("spans", pattern_spans(F.col("text")))
    tokens = spans_of(F.col("text"), TOKEN, "random", lambda s: F.lit(True))
    searched = stage.keep(searched.withColumn("tokens", tokens).select(
        "doc_id", "spans", "tokens", F.when((F.size("spans") > 0) | chosen(sample, docs.count()), F.col("text")).alias("text")), "searched")
    ratios = train_ratios(searched.where("text IS NOT NULL"), stage, sample)
    rated = searched.join(F.broadcast(ratios))  # one row

    def score(token: Column) -> Column:
        steps = F.sequence(F.lit(1), F.length(token) - 1)
        total = F.aggregate(steps, F.lit(0.0), lambda a, i: a + F.get("ratios", _pair_number(token, i)))
        return total / (F.length(token) - 1)

    apart = lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    return rated.select("doc_id", "spans", F.filter("tokens", lambda t: apart(t) & (score(t["value"]) > margin)).alias("found"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark, tables: str) -> DataFrame:
    """Secrets of every document."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(span_text(F.col("spans")), 256).alias("base_sha256"),
                        span_text(F.array_sort(F.concat("spans", "found"))).alias("spans"))

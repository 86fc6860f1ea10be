"""Benchmark questions in training documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of
template words are hashed and joined with those of the benchmark. Where little but placeholders
would be left of a window, its own words are hashed instead. A match may still be chance,
so the values behind the placeholders are compared: where the question has one value twice,
the document must, too. And a stock phrase is no leak: most of the question or a long run of its
words has to be there. Questions shorter than a window are looked for as a whole, with their own
words. All of it is DataFrame expressions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.graph import cut_lineage

WINDOW, LITERALS = 8, 5
#: Items of fewer words are everyday phrases, which give nothing away.
LEAST_WORDS = 4
#: A document gives an item away if it has this share of the item's words in place, or as many
#: matching windows as a run of so many words has.
LEAST_SHARE, LONG_RUN = 0.8, 24
#: Words added to a question or left out move the others by so many places at most.
_SLIP = 3
#: Up to so many benchmark windows (about 50 MB) are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
UNITS = "mm cm m km ft inches miles mg g kg lb pounds tons ml l litres liters gallons s sec seconds min minutes h hours days weeks months years percent degrees dollars cents euros usd eur gbp mph kmh hz khz mhz w kw v volts watts joules"
_NAME, _NUMBER, _UNIT = "\u0001", "\u0002", "\u0003"


def _values(text: Column) -> Column:
    """Letters and digits only, one space between words; ``_NAME`` before capitalised words
    inside a sentence. Points and commas within numbers go."""
    joined = F.regexp_replace(text, r"(?<=\p{Nd})[.,:](?=\p{Nd})", "")
    named = F.regexp_replace(joined, r"(?=\p{Lu})(?<=[\p{Ll}\p{Nd}][,;]?[ \n])", _NAME)
    return F.trim(F.regexp_replace(named, rf"[^\p{{L}}\p{{Nd}}{_NAME}]+", " "))


def _template(values: Column) -> Column:
    """The same words, with names, numbers and the units after them replaced."""
    names = F.regexp_replace(values, rf"{_NAME}[\p{{L}}\p{{Nd}}]+", _NAME)
    numbers = F.regexp_replace(F.lower(names), r"(?<![^ ])\p{Nd}+(?![^ ])", _NUMBER)
    return F.regexp_replace(numbers, rf"(?<={_NUMBER} )(?:{'|'.join(UNITS.split())})(?![^ ])", _UNIT)


def _with_words(texts: DataFrame) -> DataFrame:
    """Template ``words`` in place of ``text``, and the ``marked`` text behind them."""
    marked = texts.withColumn("marked", _values(F.col("text"))).drop("text")
    return marked.withColumn("words", F.split(_template(F.col("marked")), " "))


def _plain(marked: Column) -> Column:
    """The values behind template words, in lower case."""
    return F.split(F.lower(F.translate(marked, _NAME, "")), " ")


def _is_slot(word: Column) -> Column:
    return word <= _UNIT  # placeholders sort before letters and digits


def _dense_starts(width: int, most: int) -> Column:
    """First words of the windows that hold more than ``most`` of the ``places``, which count from 1.
    Each place gives the windows in which it is the first one."""

    def starts(place: Column, k: Column) -> Column:
        last = F.get("places", k + most)
        low = F.greatest(F.coalesce(F.get("places", k - 1), F.lit(0)) + 1, last - width + 1)
        high = F.least(place, F.size("words") - width + 1)
        return F.when(last.isNotNull() & (low <= high), F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    return F.flatten(F.transform("places", starts))


def _windows(texts: DataFrame, width: int, literals: int) -> DataFrame:
    """A row for each window: its place ``at`` and the hash ``window`` of its ``words``. Windows in
    which fewer than ``literals`` words are no placeholders have a second row, ``exact``, with the
    hash of their own words."""
    # Columns that a lambda reads are used twice, or Spark would work them out anew for each window.
    texts = texts.withColumn("places", F.array_compact(F.transform("words", lambda word, i: F.when(_is_slot(word), i + 1))))
    texts = texts.withColumn("dense", _dense_starts(width, width - literals))
    texts = texts.withColumn("plain", F.when(F.size("dense") > 0, _plain(F.col("marked"))))
    all_starts = F.when(F.size("words") >= width, F.sequence(F.lit(1), F.size("words") - width + 1)).otherwise(F.array().cast("array<int>"))
    row = lambda words, exact: lambda i: F.struct((i - 1).alias("at"), F.xxhash64(F.slice(words, i, width)).alias("window"), F.lit(exact).alias("exact"))
    dense_starts = F.when(F.col("plain").isNotNull(), F.col("dense")).otherwise(F.array().cast("array<int>"))
    windows = F.concat(F.transform(all_starts, row("words", False)), F.transform(dense_starts, row("plain", True)))
    return texts.select("*", F.explode(windows).alias("_found")).select("*", "_found.*").drop("_found", "places", "dense", "plain")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Each text once, numbered as ``item``, with the ``item_ids`` that have it, its template
    ``words`` and the ``values`` behind them."""
    texts = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy("text").agg(F.collect_set("item_id").alias("item_ids"))
    return _with_words(texts).withColumn("item", F.monotonically_increasing_id()).withColumn("values", _plain(F.col("marked")))


def benchmark_windows(items: DataFrame, width: int, literals: int) -> DataFrame:
    """Windows of each item, and the places and values of their ``slots``. Items made from one
    template share windows, but each has its own values, so a window is listed for every item
    that has it."""
    rows = _windows(items, width, literals).withColumnRenamed("at", "item_at")
    places = F.filter(F.sequence("item_at", F.col("item_at") + width - 1), lambda i: _is_slot(F.get("words", i)))
    slots = F.transform(places, lambda i: F.struct(i.alias("at"), F.get("values", i).alias("value")))
    return rows.select("window", "item", "item_at", "exact", slots.alias("slots")).where(F.col("exact") | (F.size("slots") <= width - literals)).drop("exact")


def _in_line(column: str) -> Column:
    """The document's ``column`` where the item's words would be, null before its first word."""
    before = F.array_repeat(F.lit(None).cast("string"), F.greatest(-F.col("shift"), F.lit(0)))
    return F.concat(before, F.slice(column, F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("asked") + F.least(F.col("shift"), F.lit(0))))


def _short_leaks(docs: DataFrame, items: DataFrame, width: int, least: int) -> DataFrame | None:
    """``doc_id`` and ``item`` where a document has all words of an item of ``least`` up to ``width - 1``
    words in a row, and how often as ``n_windows``; None if no item is that short."""
    short = items.where(F.size("values").between(least, width - 1)).select("item", F.size("values").alias("n"), F.xxhash64("values").alias("whole"))
    lengths = [r.n for r in short.select("n").distinct().collect()]  # below the width
    if not lengths:
        return None
    plain = docs.select("doc_id", _plain(_values(F.col("text"))).alias("plain"))

    def runs(n: int) -> Column:
        starts = F.when(F.size("plain") >= n, F.sequence(F.lit(1), F.size("plain") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.lit(n).alias("n"), F.xxhash64(F.slice("plain", i, n)).alias("whole")))

    found = plain.select("doc_id", F.explode(F.concat(*map(runs, sorted(lengths)))).alias("run")).select("doc_id", "run.*")
    return found.join(short, ["n", "whole"]).groupBy("doc_id", "item").agg(F.count("*").alias("n_windows"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, literals: int = LITERALS, share: float = LEAST_SHARE, long_run: int = LONG_RUN) -> DataFrame:
    """One row for each document and benchmark item that it gives away: it has ``share`` of the
    item's words, or a run of ``long_run`` words.

    ``n_windows`` windows match; of the ``n_slots`` placeholders in them, ``n_changed`` have
    another value than in the benchmark. Null texts hold nothing and are in nothing. An item of
    fewer than ``width`` words has to be there word for word, and one of fewer than
    ``LEAST_WORDS`` is not looked for. Documents that
    share a ``doc_id`` are reported as one, and so are items; null ids are not reported.
    """
    items = cut_lineage(benchmark_items(benchmark))
    known = cut_lineage(benchmark_windows(items, width, literals))
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    windows = _windows(_with_words(docs), width, literals).select("doc_id", "at", "window")
    runs = windows.join(known, "window").groupBy("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
    runs = runs.agg(F.size(F.collect_set("item_at")).alias("n_windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    found = _with_words(docs.join(runs, "doc_id")).withColumn("plain", _plain(F.col("marked")))
    found = found.join(items.select("item", F.col("words").alias("asked_words"), F.col("values").alias("asked")), "item")
    found = found.select("doc_id", "item", "n_windows", "slots", "asked_words", "asked", _in_line("words").alias("given_words"), _in_line("plain").alias("given"))
    found = found.withColumn("line", F.arrays_zip("asked_words", "asked", "given_words", "given"))
    near = lambda i: F.slice("given", F.greatest(i + 1 - _SLIP, F.lit(1)), 2 * _SLIP + 1)
    same = lambda x, i: x["asked_words"].eqNullSafe(x["given_words"]) | F.array_contains(near(i), x["asked"])
    in_place = F.array_compact(F.transform("line", lambda x, i: F.when(same(x, i), i)))
    pairs = F.transform("slots", lambda x: F.struct(x["value"].alias("asked"), F.get("line", x["at"])["given"].alias("given")))
    found = found.select("doc_id", "item", "n_windows", F.size("line").alias("n_words"), in_place.alias("in_place"), F.array_distinct(pairs).alias("pairs"))
    consistent = found.where(F.size("pairs") == F.size(F.array_distinct("pairs.asked")))
    changed = F.size(F.filter("pairs", lambda x: ~x["asked"].eqNullSafe(x["given"])))
    whole = consistent.groupBy("doc_id", "item", "n_words").agg(
        F.sum("n_windows").alias("n_windows"), F.max("n_windows").alias("longest"), F.max(F.size("pairs")).alias("n_slots"), F.max(changed).alias("n_changed"),
        F.size(F.array_distinct(F.flatten(F.collect_set("in_place")))).alias("n_in_place"),
    )
    leaks = whole.where((F.col("n_in_place") >= share * F.col("n_words")) | (F.col("longest") > long_run - width))
    leaks = leaks.select("doc_id", "item", "n_windows", "n_slots", "n_changed")
    short = _short_leaks(docs, items, width, LEAST_WORDS)
    if short is not None:
        leaks = leaks.unionByName(short.withColumns({"n_slots": F.lit(0), "n_changed": F.lit(0)}))
    named = leaks.join(items.select("item", F.explode("item_ids").alias("item_id")), "item")
    return named.groupBy("doc_id", "item_id").agg(F.sum("n_windows").alias("n_windows"), F.max("n_slots").alias("n_slots"), F.max("n_changed").alias("n_changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, same columns. ``key`` is a stored column that
    tells rows apart; rows in which it is null stay."""
    leaks = find_leaks(docs.select(F.col(key).alias("doc_id"), "text"), benchmark)
    return docs.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document gives away, so that it can be left out of training."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

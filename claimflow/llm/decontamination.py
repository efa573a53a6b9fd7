"""Finding benchmark passages in a corpus with a distributed positional index.

Every benchmark item is cut into windows of consecutive words.  The index
holds postings: a document, a position in it and the term found there.  The
postings of a window's rarest term, less the term's offset in the window, are
the places where the window may start.  Joins with the postings of the next
two terms narrow these starts, and then every term must be at its place.
Terms near their places, rather than on them, make a proximity match.  Only
Spark's own functions run here.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import write_and_read

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_IN_WORDS), "")


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of the benchmark items with the ids of their items.

    An item of fewer words than ``length`` is one window; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(length)).alias("window"))
            .agg(F.collect_set("item_id").alias("items")))


def rarest_terms(windows: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Each window with its terms by how often the corpus has them, rarest first.

    Windows with a term that the corpus lacks can't occur and are left out.
    """
    terms = windows.select("window", "items", F.posexplode("window").alias("offset", "term"))
    return (terms.join(term_counts, "term", "left")
            .groupBy("window").agg(F.first("items").alias("items"), F.sort_array(F.collect_list(
                F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("terms"))
            .where(F.col("terms")[0]["n"] > 0))


def postings_of(texts: DataFrame) -> DataFrame:
    """``doc, position, term`` of every word."""
    return texts.select("doc", F.posexplode("words").alias("position", "term"))


def near_starts(postings: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """``doc, window_id, start`` where a window's three rarest terms are within ``slack`` words of their places.

    ``aligned`` tells whether all of them are at their places exactly.  Positions are joined by blocks as long as the range allowed, so that a start
    meets few postings however often a text repeats a term.
    """
    block = 2 * slack + 1
    terms = F.col("terms")
    # The rarest term is at its place by itself; only windows of one word are confirmed by it.
    others = F.when(F.size(terms) == 1, terms).otherwise(F.slice(terms, 2, 2))
    starts = (postings.join(index.withColumn("term", terms[0]["term"]), "term")
              .select("doc", "window_id", (F.col("position") - terms[0]["offset"]).alias("start"),
                      F.size(others).alias("n_others"), F.explode(others).alias("other")).distinct())
    place = F.col("start") + F.col("other.offset")
    blocks = F.array_distinct(F.array(*(F.floor((place + d) / block) for d in (-slack, slack))))
    wanted = starts.select("doc", "window_id", "start", "n_others", F.col("other.offset").alias("offset"),
                           F.col("other.term").alias("term"), place.alias("place"), F.explode(blocks).alias("block"))
    there = postings.select(F.col("doc").alias("in_doc"), F.col("term").alias("found"), "position",
                            F.floor(F.col("position") / block).alias("in_block"))
    met = ((F.col("doc") == F.col("in_doc")) & (F.col("term") == F.col("found")) & (F.col("block") == F.col("in_block"))
           & F.col("position").between(F.col("place") - slack, F.col("place") + slack))
    start = ["doc", "window_id", "start", "n_others"]
    return (wanted.join(there, met).groupBy(*start, "offset").agg(F.min(F.abs(F.col("position") - F.col("place"))).alias("off"))
            .groupBy(*start).agg(F.count("*").alias("n_met"), F.max("off").alias("off")).where("n_met = n_others")
            .select("doc", "window_id", "start", (F.col("off") == 0).alias("aligned")))


def flag_marked(rows: DataFrame, marked: DataFrame, buckets: int = 1024) -> DataFrame:
    """``rows`` with ``maybe``: true if their ``doc`` is among ``marked``, and for a few others; without a shuffle.

    One bit per marked document is set in a bitmap of ``buckets`` times 4 KB.
    That size holds for any number of documents, so the bitmap is broadcast.
    """
    place = F.pmod("doc", F.lit(buckets << 15))
    bucket, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit((1 << 15) - 1))
    bits = marked.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright("bit", 3).cast("int") + 1, F.lit(1))), 16, 10)
    found = rows.withColumns({"bucket": bucket, "bit": bit}).join(F.broadcast(bits), "bucket", "left")
    is_set = F.expr("coalesce(getbit(byte, cast(bit & 7 as int)) = 1, false)")
    return found.withColumn("byte", byte.cast("int")).select(*rows.columns, is_set.alias("maybe"))


def exact_starts(near: DataFrame, index: DataFrame, texts: DataFrame) -> DataFrame:
    """The starts at which every term of the window is at its place, with the window's end.

    Only texts with an aligned start are moved, and they are cut into words after that.
    """
    near = near.where("aligned")
    marked = near.select("doc").distinct()
    moved = flag_marked(texts, marked).where("maybe").join(marked, "doc", "left_semi")
    postings = postings_of(moved.select("doc", words_of(F.col("text")).alias("words")))
    places = (near.join(index.select("window_id", "terms"), "window_id")
              .select("doc", "window_id", "start", F.size("terms").alias("length"), F.explode("terms").alias("t"))
              .select("doc", "window_id", "start", "length", (F.col("start") + F.col("t.offset")).alias("position"),
                      F.col("t.term").alias("term")))
    return (places.join(postings, ["doc", "position", "term"], "left_semi")
            .groupBy("doc", "window_id", "start", "length").count().where("count = length")
            .select("doc", "window_id", "start", (F.col("start") + F.col("length")).alias("end")))


def covered_words(hits: str) -> str:
    """SQL for the number of positions inside any of the (start, end) pairs of an array column."""
    return (f"aggregate(array_sort({hits}), named_struct('upto', 0, 'n', 0L), (a, h) -> named_struct("
            "'upto', greatest(a.upto, h.end), 'n', a.n + greatest(h.end - greatest(h.start, a.upto), 0)), a -> a.n)")


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, slack: int = 3,
                       broadcast_words: int = 200_000) -> DataFrame:
    """Benchmark passages in every whole document.

    ``n_hit`` counts the document's words inside an occurrence of a window,
    ``n_items`` the items with such windows, and ``items_sha256`` digests
    their ids.  ``n_near_items`` counts the items of which some window has
    its three rarest terms within ``slack`` words of their places, exact
    matches included.

    The windows are broadcast while the benchmark has at most
    ``broadcast_words`` words, which are counted first; more of them are
    joined by shuffles.  Postings of the terms that windows are looked up by
    are written and read again.  Null texts have no words, items with a null id make
    hits without being counted, repeated rows each get their row, and other
    columns are ignored.
    """
    n_words = benchmark.agg(F.coalesce(F.sum(F.size(words_of(F.col("text")))), F.lit(0))).first()[0]
    small = F.broadcast if n_words <= broadcast_words else (lambda df: df)
    # A document is known by a hash of its id and text, as ids may be null or repeat.
    known = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    texts = known.select("doc_id", "doc", words_of(F.col("text")).alias("words"))
    windows = item_windows(benchmark, length)
    vocabulary = windows.select(F.explode("window").alias("term")).distinct()
    term_counts = (texts.select(F.explode("words").alias("term")).join(small(vocabulary), "term")
                   .groupBy("term").agg(F.count("*").alias("n")))
    index = write_and_read(rarest_terms(windows, term_counts)
                           .select(F.xxhash64("window").alias("window_id"), "terms", "items"), "windows")
    lookup = index.select(F.explode(F.slice("terms", 1, 3)).alias("t")).select("t.term").distinct()
    postings = write_and_read(postings_of(texts).join(small(lookup), "term", "left_semi"), "postings")
    near = write_and_read(near_starts(postings, small(index.select("window_id", "terms")), slack), "starts")

    exact = exact_starts(near, small(index), known.select("doc", "text")).withColumn("exact", F.lit(True))
    found = (near.join(exact, ["doc", "window_id", "start"], "left")
             .join(small(index.select("window_id", "items")), "window_id"))
    hits = (found.groupBy("doc")
            .agg(F.collect_set(F.when(F.col("exact"), F.struct("start", "end"))).alias("hits"),
                 F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("items"))))).alias("items"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("items")))).alias("n_near"))
            .select("doc", "items", "n_near", F.expr(covered_words("hits")).alias("n_hit")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (texts.select("doc_id", "doc", F.size("words").cast("long").alias("n_words")).join(hits, "doc", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.sort_array(items), ",").cast("binary"), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated"),
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near_items")))

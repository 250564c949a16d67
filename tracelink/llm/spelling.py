"""Groups spelling variants of words around their most frequent form.

Two words are near if one edit (a character inserted, deleted or replaced)
turns one into the other. To find near words without comparing all of them,
each word is looked at as its two-character grams, ordered from rare to common:

* its *prefix* is the three rarest grams, and all others as rare as the third;
* its *pivots* are the two prefix grams that are rarest together among those
  that do not overlap, found by dynamic programming along the word.

One edit spoils at most one pivot. The other one stays, and lies in the prefix
of the near word if that word's prefix reaches at least as far. An edit also
leaves everything on one side of the pivot as it was. So pivots are joined to
prefix grams with an equal gram, equal place from that side and equal text up
to it, and the few pairs found are confirmed by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelink.llm.tables import saved

PREFIX_GRAMS = 3
LEAST_CHARS = PREFIX_GRAMS + 1
GRAM = "struct<n:bigint,gram:string,at:int>"


def _pivots(prefix: Column) -> Column:
    """The two grams of a prefix that do not overlap and have the smallest sum of counts."""
    by_place = F.array_sort(prefix, lambda a, b: a["at"] - b["at"])
    none = F.lit(None).cast(GRAM)
    pair = lambda a, b: F.struct((a["n"] + b["n"]).alias("n"), a.alias("a"), b.alias("b"))
    # ``one``: rarest gram that ends before the current one starts, save for ``last``, the gram just before it.
    start = F.struct(none.alias("one"), none.alias("last"), F.lit(None).cast(f"struct<n:bigint,a:{GRAM},b:{GRAM}>").alias("two"))

    def step(s: Column, g: Column) -> Column:
        free = F.least(s["one"], F.when(s["last"]["at"] < g["at"] - 1, s["last"]))
        return F.struct(
            F.least(s["one"], s["last"]).alias("one"),
            g.alias("last"),
            F.least(s["two"], F.when(free.isNotNull(), pair(free, g))).alias("two"),
        )

    return F.aggregate(by_place, start, step, lambda s: F.array(s["two"]["a"], s["two"]["b"]))


def near_words(words: DataFrame) -> DataFrame:
    """(a, b) with a < b: all pairs of ``words`` (word) that one edit apart; words need at least LEAST_CHARS characters."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.select("word", F.posexplode(F.transform(places, lambda i: F.col("word").substr(i, F.lit(2)))).alias("at", "gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "gram", (F.col("at") + 1).alias("at"))))
    rows = grams.join(common, "gram").groupBy("word").agg(ordered.alias("grams"))
    rank = lambda g: F.struct(g["n"].alias("n"), g["gram"].alias("gram"))
    rows = rows.withColumn("reach", rank(F.get("grams", F.lit(PREFIX_GRAMS - 1))))
    rows = rows.withColumn("prefix", F.filter("grams", lambda g: rank(g) <= F.col("reach")))
    rows = saved(rows.select("word", "reach", "prefix", _pivots(F.col("prefix")).alias("pivots")), "word-grams")

    def sides(name: str) -> DataFrame:
        one = rows.select("word", "reach", F.explode(name).alias("g"))
        up_to = F.struct(F.lit("start").alias("side"), F.col("word").substr(F.lit(1), F.col("g.at") + 1).alias("text"), F.col("g.at").alias("at"))
        from_end = F.char_length("word") - F.col("g.at")
        down_to = F.struct(F.lit("end").alias("side"), F.col("word").substr(F.col("g.at"), from_end + 1).alias("text"), from_end.alias("at"))
        return one.select("word", "reach", F.explode(F.array(up_to, down_to)).alias("key")).select("word", "reach", "key.side", "key.text", "key.at")

    found = sides("pivots").alias("p").join(sides("prefix").alias("q"), ["side", "text", "at"])
    found = found.where("p.reach <= q.reach AND p.word != q.word AND levenshtein(p.word, q.word, 1) = 1")
    return found.select(F.least("p.word", "q.word").alias("a"), F.greatest("p.word", "q.word").alias("b")).distinct()


def spelling_variants(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word of ``occurrences`` (word), one row per place where it stands.

    Words with fewer than ``min_chars`` characters or ``min_count`` places are
    left out, nulls too. ``form`` is the near word with most places (of equals
    the first in character order), if it has at least ``times`` as many as the
    word. ``root`` is the last word on the way from form to form. Other columns
    of the input are not looked at, and an empty table gives an empty result.
    """
    if min_chars < LEAST_CHARS:
        raise ValueError(f"min_chars must be at least {LEAST_CHARS}")
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in a circle")
    counts = occurrences.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = saved(counts.where(F.col("n") >= min_count), "words")
    pairs = saved(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    other = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = both.join(other, "b").groupBy("a").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word"))).alias("top")
    )
    rows = words.join(near.withColumnRenamed("a", "word"), "word", "left")
    is_form = -F.col("top.n") >= times * F.col("n")
    rows = rows.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("top.word")).alias("form"), F.when(is_form, -F.col("top.n")).alias("form_n"),
    )
    rows = saved(rows.withColumn("root", F.coalesce("form", "word")), "forms")
    # Counts grow by ``times`` with each step, so ways are short, and every pass doubles the part walked.
    while True:
        ahead = rows.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        if rows.join(ahead, "root", "left_semi").isEmpty():
            return rows.select("word", "form", "root", "n", "n_near", "form_n")
        rows = saved(rows.join(ahead, "root", "left").withColumn("root", F.coalesce("ahead", "root")).drop("ahead"), "forms")

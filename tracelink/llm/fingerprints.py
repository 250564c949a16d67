"""Document fingerprints as invertible Bloom lookup sketches.

A text is cut into parts of some twenty words. Borders depend on the characters
around them, so an edit changes the parts near it only. The start of a text is
cut finer, which gives short texts several parts as well.

A fingerprint is a set of small tables; each part belongs to one of them by
its digest. There the digest is added to three cells, which hold a count and
the XOR of the digests and of their check values. Subtracting two fingerprints
cancels the parts that both texts have. A cell left with a single digest gives
it away; taking that digest out of its other cells uncovers more, until all
differing parts are known. A table that is too small for its difference is
made again with twice the cells.

Work grows in proportion to the text: the digests of a text are spread over
its tables by grouping rows, and each table has a bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 30
CHARS_PER_TABLE = 1600
#: How often a table that is too small is made again.
ATTEMPTS = 4
ROUNDS = 12
#: A third of the characters of scripts without spaces may end a part.
_ENDS_UNSPACED = r"[฀-ฏក-ត぀-く゠-ク一-埿가-럿]"
#: A part ends after a line, a sentence, or a word whose last character is one of these.
PART = (
    rf"(?s)(?<=\A.{{0,100}}).{{4,16}}?(?:\s|{_ENDS_UNSPACED})"
    rf"|.{{100,400}}?(?:\n|[a-hA-H0-4.!?]\s|{_ENDS_UNSPACED})|.{{1,400}}"
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def part_digests(text: Column) -> Column:
    """Distinct digests of the parts of a text; none for an empty one."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PART), F.lit(0)), lambda part: F.xxhash64(part)))


def _cells_of(digest: Column, salt: Column) -> Column:
    """The three cells of a digest, one in each third of a table, as bits of a number."""
    third = CELLS // 3
    h = F.xxhash64(digest, salt)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), (F.pmod(F.shiftright(h, 20 * i), F.lit(third)) + i * third).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check")).bitwiseAND(F.lit(0xFFFFFFFF))


def _add(cell: Column, item: Column, sign: int) -> Column:
    return F.struct(
        (cell["n"] + sign * item["n"]).alias("n"), cell["d"].bitwiseXOR(item["d"]).alias("d"), cell["c"].bitwiseXOR(item["c"]).alias("c")
    )


def _put(cells: Column, items: Column, sign: int) -> Column:
    """``cells`` with ``items`` (n, d, c, at) added to, or taken out of, the cells where they belong."""
    return F.transform(cells, lambda cell, i: F.aggregate(F.filter(items, lambda x: F.getbit(x["at"], i) == 1), cell, lambda c, x: _add(c, x, sign)))


def table_cells(digests: Column, salt: Column | None = None) -> Column:
    """The cells (count n, digests d, check values c) of one table."""
    salt = F.lit(0) if salt is None else salt
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("c"))
    item = lambda d: F.struct(F.lit(1).alias("n"), d.alias("d"), _check(d).alias("c"), _cells_of(d, salt).alias("at"))
    return _let(F.transform(digests, item), lambda items: _put(F.array_repeat(zero, CELLS), items, 1))


def peeled(a: Column, b: Column, salt: Column | None = None) -> Column:
    """How many digests only one of two tables has, from their cells; null if they cannot all be recovered."""
    salt = F.lit(0) if salt is None else salt
    cells = F.zip_with(a, b, lambda x, y: _add(x, y, -1))

    def step(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["c"] == _check(c["d"])))
        item = lambda c: F.struct(c["n"].alias("n"), c["d"].alias("d"), c["c"].alias("c"), _cells_of(c["d"], salt).alias("at"))
        taken = lambda found: F.when(F.size(found) == 0, state).otherwise(
            F.struct(_put(state["cells"], found, -1).alias("cells"), (state["found"] + F.size(found)).alias("found"))
        )
        return _let(F.array_distinct(F.transform(single, item)), taken)

    clean = lambda c: (c["n"] == 0) & (c["d"] == 0) & (c["c"] == 0)
    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.when(F.forall(s["cells"], clean), s["found"]))


def _again(a: Column, b: Column) -> Column:
    """``peeled`` for the digests of a table that was too small: in 2 tables, then in 4 and so on, up to ATTEMPTS times."""

    def attempt(known: Column, number: Column) -> Column:
        count = F.call_function("shiftleft", F.lit(1), number)
        of = lambda digests, t: F.filter(digests, lambda d: F.pmod(F.xxhash64(d, -number), count) == t)
        one = lambda t: peeled(table_cells(of(a, t), number), table_cells(of(b, t), number), number)
        found = F.aggregate(F.transform(F.sequence(F.lit(0), count - 1), one), F.lit(0), lambda s, n: s + n)
        return F.when(known.isNull(), found).otherwise(known)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ATTEMPTS)), F.lit(None).cast("int"), attempt)


def _as_text(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", c["n"], F.lower(F.hex(c["d"])), F.lower(F.hex(c["c"])))), ",")


def _tables(chars: Column) -> Column:
    return (F.floor(chars / F.lit(CHARS_PER_TABLE)) + 1).cast("int")


def compare_versions(rows: DataFrame, tasks: int) -> DataFrame:
    """Fingerprints of two versions of each text, and their likeness to one another and to another text.

    ``rows`` has the columns key (unique), info (a struct, passed on), and old,
    new and other: structs of ``chars`` (length) and ``parts`` (digests).
    Returns info, fingerprint and new_fingerprint, near_new and near_other.
    Likeness is the number of shared parts over the number of distinct ones,
    and 1 for two texts without parts. A fingerprint depends on its text alone.
    """
    size = lambda name: _tables(F.col(f"{name}.chars"))
    none = F.array().cast("array<bigint>")
    pair = lambda which, a, b, tables: F.struct(F.lit(which).alias("which"), a.alias("a"), b.alias("b"), tables.alias("tables"))
    old, new, other = (F.col(f"{name}.parts") for name in ("old", "new", "other"))
    resized = F.when(size("new") != size("old"), pair("resized", none, new, size("new")))
    pairs = F.array_compact(
        F.array(pair("new", old, new, size("old")), pair("other", old, other, _tables(F.col("old.chars") + F.col("other.chars"))), resized)
    )
    counts = F.struct(*(F.size(c).alias(n) for n, c in (("old", old), ("new", new), ("other", other)))).alias("counts")
    # Few bytes, but much work: spread by rows. All that follows stays within these tasks.
    rows = rows.repartition(tasks, "key").select("key", F.struct("info", counts).alias("info"), F.explode(pairs).alias("p"))
    side = lambda name: F.transform(f"p.{name}", lambda d: F.struct(F.lit(name).alias("side"), d.alias("d")))
    head = F.array(F.struct(F.lit("").alias("side"), F.lit(None).cast("long").alias("d")))
    digests = rows.select("key", "info", "p.which", "p.tables", F.explode(F.concat(head, side("a"), side("b"))).alias("x"))
    table = F.pmod(F.xxhash64("x.d"), F.col("tables").cast("long"))
    of = lambda name: F.collect_list(F.when(F.col("x.side") == name, F.col("x.d"))).alias(name)
    tables = digests.groupBy("key", "which", "tables", F.when(F.col("x.side") != "", table).alias("table")).agg(
        of("a"), of("b"), F.max(F.when(F.col("x.side") == "", F.col("info"))).alias("info")
    )
    sketches = tables.withColumns({"cells_a": table_cells(F.col("a")), "cells_b": table_cells(F.col("b"))})
    a, b = F.col("a"), F.col("b")
    exact = F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))  # out of luck with every size
    apart = F.when(F.col("which") != "resized", F.coalesce(peeled(F.col("cells_a"), F.col("cells_b")), _again(a, b), exact))
    # Tables without digests of a text are no part of its fingerprint.
    text = lambda side, which: F.when(
        (F.col("which") == which) & (F.size(side) > 0), F.struct("table", _as_text(F.col(f"cells_{side}")).alias("cells"))
    )
    found = sketches.select(
        "key", "which", "tables", "info", apart.alias("apart"),
        text("a", "new").alias("old"), text("b", "new").alias("new"), text("b", "resized").alias("resized"),
    )
    total = lambda which: F.sum(F.when(F.col("which") == which, F.col("apart"))).alias(f"apart_{which}")
    sizes = lambda which: F.max(F.when(F.col("which") == which, F.col("tables"))).alias(f"tables_{which}")
    done = found.groupBy("key").agg(
        F.max("info").alias("info"), total("new"), total("other"), sizes("new"), sizes("resized"),
        *(F.sort_array(F.collect_list(c)).alias(c) for c in ("old", "new", "resized")),
    )
    joined = lambda tables, cells: F.concat_ws(
        ";", F.col(tables), F.array_join(F.transform(cells, lambda t: F.concat_ws(":", t["table"], t["cells"])), ";")
    )

    def likeness(which: str) -> Column:
        both = F.col("info.counts.old") + F.col(f"info.counts.{which}")
        return F.when(both == 0, 1.0).otherwise((both - F.col(f"apart_{which}")) / (both + F.col(f"apart_{which}"))).alias(f"near_{which}")

    return done.select(
        "info.info",
        joined("tables_new", "old").alias("fingerprint"),
        F.when(F.col("tables_resized").isNull(), joined("tables_new", "new")).otherwise(joined("tables_resized", "resized")).alias("new_fingerprint"),
        likeness("new"),
        likeness("other"),
    )

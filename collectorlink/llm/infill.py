"""Texts rearranged for learning to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, and marks tell
the model which part is which.  Where the lines end is kept as a compressed set
of offsets: for each 65,536 characters one container, whichever is smallest of

* ``array``: the sorted offsets,
* ``run``: first offset and size of each row of consecutive ones (blank lines),
* ``bitmap``: 64 offsets a word.

Containers, and the runs and words inside them, come with running totals.  To
find the k-th line end, the totals name its container and then its run or word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 1 << 16  # characters a container covers
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _pieces(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _totals(numbers: Column) -> Column:
    """Running totals; linear in practice, as containers hold a few thousand numbers at most."""
    start = F.array(F.lit(0))
    sums = F.aggregate(numbers, start, lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    return F.slice(sums, 2, F.size(numbers))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _container(part: Column) -> Column:
    """``(kind, data, upto)`` of the offsets of line feeds in up to ``SPAN`` characters."""

    def made(kind: str, data: Column, upto: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), data.alias("data"), upto.alias("upto"))

    def ends(pattern: str, n: Column) -> Column:
        """Ends of the first ``n`` matches, which follow one another; what is left matches as a whole."""
        return _totals(F.slice(F.transform(_pieces(part, pattern + "|[^\n]++"), F.char_length), F.lit(1), n))

    def array(n: Column) -> Column:
        offsets = F.transform(ends("[^\n]*+\n", n), lambda end: (end - 1).cast("long"))
        return made("array", offsets, F.lit(None).cast("array<int>"))

    def run(sizes: Column) -> Column:
        starts = F.zip_with(ends("[^\n]*+\n++", F.size(sizes)), sizes, lambda end, n: (end - n).cast("long"))
        return made("run", starts, _totals(sizes))

    bits = F.translate(F.regexp_replace(part, "[^\n]", "0"), "\n", "1")
    words = F.transform(_pieces(bits, ".{1,64}+"), lambda b: F.conv(F.reverse(b), 2, -10).cast("long"))
    bitmap = _let(words, lambda w: made("bitmap", w, _totals(F.transform(w, F.bit_count))))

    def smallest(n: Column) -> Column:
        # bytes: 4 a run, 2 an offset, 8192 a bitmap
        runs = _let(F.transform(_pieces(part, "\n++"), F.char_length), run)
        few_runs = 4 * n["runs"] < F.least(2 * n["all"], F.lit(SPAN // 8))
        return F.when(few_runs, runs).when(2 * n["all"] <= SPAN // 8, array(n["all"])).otherwise(bitmap)

    counts = F.struct(F.regexp_count(part, F.lit("\n")).alias("all"), F.regexp_count(part, F.lit("\n++")).alias("runs"))
    return _let(counts, smallest)


def line_ends(text: Column) -> Column:
    """``(upto, containers)``: the set of offsets of the last characters of all lines, a last line without line feed included."""
    closed = F.when(F.endswith(text, F.lit("\n")) | (text == ""), text).otherwise(F.concat(text, F.lit("\n")))
    parts = _pieces(closed, f"(?s).{{1,{SPAN}}}+")
    sizes = F.transform(parts, lambda p: F.regexp_count(p, F.lit("\n")))
    return F.struct(_totals(sizes).alias("upto"), F.transform(parts, _container).alias("containers"))


def line_count(ends: Column) -> Column:
    return F.coalesce(F.array_max(ends["upto"]), F.lit(0)).cast("long")


def _search(upto: Column, k: Column) -> Column:
    """``(at, k)``: index of the part that holds the ``k``-th member, and the member's number in that part."""
    index = F.size(F.filter(upto, lambda n: n < k))
    return _let(index, lambda i: F.struct(i.alias("at"), (k - F.coalesce(F.get(upto, i - 1), F.lit(0))).cast("int").alias("k")))


def _select(container: Column, k: Column) -> Column:
    """The ``k``-th offset in a container."""
    data = container["data"]

    def in_word(found: Column) -> Column:
        word = F.get(data, found["at"])
        bits = _let(word, lambda w: F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(w, b) == 1))
        return found["at"] * 64 + F.get(bits, found["k"] - 1)

    found = _search(container["upto"], k)
    return (
        F.when(container["kind"] == "array", F.get(data, k - 1))
        .when(container["kind"] == "run", _let(found, lambda f: F.get(data, f["at"]) + f["k"] - 1))
        .otherwise(_let(found, in_word))
    )


def end_of_line(ends: Column, k: Column) -> Column:
    """Number of characters up to the end of line ``k``, counted from 1; 0 for ``k`` = 0."""

    def offset(found: Column) -> Column:
        return found["at"].cast("long") * SPAN + _select(F.get(ends["containers"], found["at"]), found["k"]) + 1

    return F.when(k == 0, F.lit(0)).otherwise(_let(_search(ends["upto"], k), offset))


def fill_in_middle(
    docs: DataFrame, text: str = "text", identity: str = "doc_id", seed: int = 7, percent: int = 100, suffix_first: int = 50
) -> DataFrame:
    """``docs`` with ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these
    in the form ``spm`` (suffix, prefix, middle), the others as ``psm``.  Texts
    that are empty or hold one of the marks stay as they are: ``plain``.  Form
    and cuts depend on ``seed`` and the row's ``identity`` only; rows without an
    identity share theirs.  A null text is empty.  Columns of ``docs`` with the
    names of new ones are replaced.
    """
    new = ("n_lines", "form", "prefix_chars", "middle_chars", "output")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(identity).cast("string"), F.lit(""))), 256)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new]).alias("given"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.transform(F.array(*[F.substring(digest, i, 8) for i in (1, 9, 17, 25)]), lambda h: F.conv(h, 16, 10).cast("long")).alias("h"),
    )
    rows = rows.withColumn("ends", line_ends(F.col("text")))
    n, h = line_count(F.col("ends")), F.col("h")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (h[2] % 100 >= percent)
    rows = rows.withColumns(
        {
            "n": n,
            "form": F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm"),
            # the last line may lack the line feed that its end was counted with
            "cuts": F.transform(F.array(h[0] % (n + 1), h[1] % (n + 1)), lambda k: F.least(end_of_line(F.col("ends"), k), F.char_length("text"))),
        }
    ).withColumn("cuts", F.array_sort("cuts"))
    first, second = F.col("cuts")[0].cast("int"), F.col("cuts")[1].cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.char_length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cut = F.col("form") != "plain"
    return rows.select(
        "given.*",
        F.col("n").alias("n_lines"),
        "form",
        F.when(cut, first.cast("long")).alias("prefix_chars"),
        F.when(cut, (second - first).cast("long")).alias("middle_chars"),
        output.alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""

    def split(joined: Column, mark: str) -> tuple[Column, Column]:
        head = F.substring_index(joined, mark, 1)
        return head, F.substring(joined, F.char_length(head) + len(MIDDLE) + 1, F.char_length(joined))

    def restored(second: str) -> tuple[Column, Column, Column]:
        one, rest = split(F.substring(output, F.lit(len(MIDDLE) + 1), F.char_length(output)), second)
        two, middle = split(rest, MIDDLE)
        return one, two, middle

    prefix, suffix, middle = restored(SUFFIX)
    psm = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = restored(PREFIX)
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(F.concat(prefix, middle, suffix))

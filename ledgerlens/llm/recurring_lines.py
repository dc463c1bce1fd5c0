"""Drop lines that repeat across documents, by a log-template tree.

A line descends a tree of fixed depth: first by its number of tokens, then by its
leading tokens, with runs of digits written as 0.  Lines of a leaf share a
template if they agree in all other tokens, or, when they are long, in all but
one quarter of them: the fields in that quarter are variable.  Shorter lines may
differ in any two tokens if enough words remain and enough documents hold the
template, since ordinary sentences can be that close by chance.  Lines that are
mostly numbers are data and must be equal, digits included.  The line
stays in the smallest doc_id that holds its template and goes everywhere else, so
one copy of every passage is kept.

Each line becomes one key per template that it could belong to, so a template
is found by grouping keys and no two lines are ever compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Leading tokens that choose the leaf.
LEADING = 3
#: Shorter lines recur by chance and are left alone; from the second length on a quarter of the tokens is variable.
MIN_TOKENS, MIN_VARIABLE = 3, 16
#: Words that a line needs before its digits count as variable, and before two of its tokens do.
WORDS_BY_DIGITS, WORDS_BY_FIELDS = 2, 6
#: Documents that must hold a short template with two variable tokens.
FIELD_DOCS = 3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def _tokens(line: Column) -> Column:
    return F.filter(F.split(line, "[ \t\r]"), lambda t: t != "")


def _words(tokens: Column) -> Column:
    return F.size(F.filter(tokens, lambda t: t.rlike(r"^[^0-9]*\p{L}[^0-9]*$")))


def template_keys(line: Column) -> Column:
    """Keys of the templates that a line could belong to; none for a short line.

    Odd keys are those of short templates with variable tokens.
    """
    def keys(tokens: Column, numeric: Column) -> Column:
        count, quarter = F.size(tokens), F.ceil(F.size(tokens) / 4).cast("int")
        leaf = F.xxhash64(count, F.slice(tokens, 1, LEADING))

        def even(key: Column) -> Column:
            return key.bitwiseAND(F.lit(-2).cast("long"))

        def quarters(parts: Column) -> Column:
            return F.array(*[even(F.xxhash64(leaf, F.lit(i), *[F.get(parts, j) for j in range(4) if j != i])) for i in range(4)])

        def pairs(own: Column) -> Column:
            # Taking two tokens' hashes out of the whole leaves the others.
            return _let(F.aggregate(own, F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(h)), lambda whole: F.flatten(F.transform(
                F.sequence(F.lit(LEADING), count - 2), lambda i: F.transform(F.sequence(i + 1, count - 1), lambda j: F.xxhash64(
                    leaf, i, j, whole.bitwiseXOR(F.get(own, i)).bitwiseXOR(F.get(own, j))).bitwiseOR(F.lit(1).cast("long"))))))

        parts = F.transform(F.array(*map(F.lit, range(4))), lambda i: F.xxhash64(F.slice(tokens, i * quarter + 1, quarter)))
        same = F.array(even(F.xxhash64(leaf, tokens)))
        return (F.when(count < MIN_TOKENS, None).when(numeric, same).when(count >= MIN_VARIABLE, _let(parts, quarters))
                .when(_words(tokens) >= WORDS_BY_FIELDS, F.concat(same, _let(F.transform(tokens, lambda t, i: F.xxhash64(i, t)), pairs)))
                .otherwise(same))

    def mostly_numbers(tokens: Column) -> Column:
        return _let(_words(tokens), lambda n: (n < WORDS_BY_DIGITS) | (2 * n < F.size(tokens)))

    numeric = F.when(line.rlike("[0-9]"), _let(_tokens(line), mostly_numbers)).otherwise(False)
    return _let(numeric, lambda exact: _let(_tokens(F.when(exact, line).otherwise(F.regexp_replace(line, "[0-9]+", "0"))),
                                            lambda tokens: keys(tokens, exact)))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop: one row per document that has any, with doc_id and the
    lines' places (from 0)."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    keyed = lines.select("doc_id", "line", F.explode(template_keys(F.col("content"))).alias("key"))
    # A document counts once for each key.
    held = docs.where("doc_id is not null").select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform(
        F.split("text", "\n"), lambda x: F.coalesce(template_keys(x), F.array().cast("array<bigint>")))))).alias("key"))
    owners = (held.groupBy("key").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n"))
              .where((F.col("n") >= FIELD_DOCS) | ((F.col("n") > 1) & (F.col("key") % 2 == 0))).select("key", "owner"))
    return (keyed.join(owners, "key").where("doc_id > owner")
            .groupBy("doc_id").agg(F.collect_set("line").alias("recurring")))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines whose template stands in a smaller doc_id.

    Takes doc_id, text and any other columns, which it returns, and adds
    lines_before and lines_dropped, in place of columns of these names.  A document can
    end up with an empty text.  Null texts and rows without a doc_id stay as they are;
    a row that occurs twice is treated alike both times.
    """
    found = recurring_lines(docs).select(F.col("doc_id").alias("_doc"), "recurring")
    recurring, lines = found["recurring"], F.split(docs["text"], "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(recurring, i)), "\n")
    joined = docs.join(found, docs["doc_id"] == found["_doc"], "left")
    return joined.select(
        *[F.when(recurring.isNull(), docs["text"]).otherwise(kept).alias("text") if c == "text" else docs[c]
          for c in docs.columns if c not in ("lines_before", "lines_dropped")],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("lines_before"),
        F.coalesce(F.size(recurring), F.lit(0)).cast("long").alias("lines_dropped"))

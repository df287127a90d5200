"""Drops lines whose template recurs across documents: a parse tree of fixed depth, in Spark.

A line goes down the tree by its number of tokens and its leading tokens.  A
token with a digit is a variable field from the start.  At the leaf the rest of
the line is generalised: it is cut into ``FIELDS`` equal fields, and each form
with two of them left open is a template; in a line of fewer than ``LONG``
tokens one field is open.  Lines that differ in those fields thus share a
template, and a template found in enough documents marks its lines as
boilerplate, which is dropped.

Copies of a text, edited ones included, count as one document: a line that only
they have is no boilerplate.  Copies are found by what their texts share, not
their lines, since an edit changes a long line as a whole.

Each line is judged by itself, so copies and short pages lose their boilerplate
like any other document; a page of nothing but boilerplate becomes empty.  Only built-in DataFrame functions are used, and only hashes of
templates are shuffled, not lines.

Nulls and odd input: null and empty texts stay as they are; blank lines are
never dropped; rows with a null or repeated id are told apart by their text;
equal rows count once; other columns are kept, whatever their names.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.files import commit_table
from marketlens.llm.joins import join_spread

#: Leading tokens that lead to a leaf, and fields of the rest of a line.
DEPTH = 2
FIELDS = 4
#: Tokens from which on a line may vary in two fields; what stays fixed is then at least half of it.
LONG = 12
#: A token that has a digit, read once from its start.
_WITH_DIGIT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
#: Samples of a text's pieces, and how many of them in a row make two texts candidates for copies.
SAMPLES, BAND = 24, 3
#: Texts are copies when they have this share of their samples in common.
ALIKE = 0.5
#: A text is cut into pieces after these, so an edit changes one piece; plain text, since a pattern takes ten times as long.
_PIECE_ENDS = ("e ", ". ", ", ", "\n", *(f"{digit} " for digit in range(10)))
_CUT = "\x01"
#: White space between tokens, besides the space.
_OTHER_SPACES = "\t\n\x0b\x0c\r"


def _has_token(text: Column) -> Column:
    return F.ltrim(text, F.lit(" " + _OTHER_SPACES)) != ""


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _text_key() -> Column:
    return F.xxhash64("text")


def _end(field: int) -> Column:
    """How many tokens of a line lie up to the end of a field, counted from 1."""
    return F.lit(DEPTH) + F.floor(F.greatest(F.col("n_tokens") - DEPTH, F.lit(0)) * field / F.lit(FIELDS)).cast("int")


def _tokens(line: str, number: Column) -> Column:
    """The first tokens of a line, or the last ones where the number is negative."""
    return F.call_function("substring_index", F.col(line), F.lit(" "), number)


def _templates(size: Column, lead: str, fields: list[str]) -> Column:
    """Hashes of a line's forms with fields open; equal lines share them all, so the whole line needs none of its own."""

    def forms(n_open: int) -> Column:
        fixed = combinations(range(FIELDS), FIELDS - n_open)
        return F.array(*(F.xxhash64(size, F.lit(str(kept)), lead, *(fields[k] for k in kept)) for kept in fixed))

    return F.when(size >= LONG, forms(2)).when(size >= DEPTH + FIELDS, forms(1)).otherwise(forms(0))


def find_copies(docs: DataFrame, folder: str) -> DataFrame:
    """(text_key, copies_of) of every text of ``docs`` that is an edited copy of another; ``copies_of`` names the group.

    The samples are the pieces with the smallest hashes, so copies have most of
    them in common.  In each band texts are compared with the first one only,
    which keeps large groups linear.
    """
    # Looking for an end is quicker than replacing it, and most texts lack most of them.
    mark = lambda text, end: F.when(F.contains(text, end), F.replace(text, end, F.lit(_CUT))).otherwise(text)
    marked = F.aggregate(F.array(*map(F.lit, _PIECE_ENDS)), F.col("text"), mark)
    pieces = F.transform(F.split(marked, _CUT), lambda piece: F.xxhash64(piece))
    samples = docs.where(_has_token(F.col("text"))).select(
        _text_key().alias("text_key"), F.slice(F.sort_array(F.array_distinct(pieces)), 1, SAMPLES).alias("samples"))
    samples = commit_table(samples.groupBy("text_key").agg(F.first("samples").alias("samples")), f"{folder}/samples")
    starts = F.sequence(F.lit(1), F.greatest(F.size("samples") - BAND + 1, F.lit(1)))
    bands = F.transform(starts, lambda start: F.xxhash64(F.slice("samples", start, BAND)))
    keyed = samples.select("text_key", F.explode(bands).alias("band"))
    firsts = keyed.groupBy("band").agg(F.min("text_key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = join_spread(keyed, firsts, "band", spread_by="text_key", replicas=8).where("text_key != first")
    pairs = pairs.select("text_key", "first").distinct()
    others = samples.select(F.col("text_key").alias("first"), F.col("samples").alias("others"))
    common = F.size(F.array_intersect("samples", "others")) >= ALIKE * F.greatest(F.size("samples"), F.size("others"))
    links = join_spread(pairs.join(samples, "text_key"), others.join(pairs.select("first").distinct(), "first", "left_semi"),
                        "first", spread_by="text_key", replicas=8).where(common)
    links = links.select(F.col("text_key").alias("a"), F.col("first").alias("b"))
    return connected_components(links, f"{folder}/copies").toDF("text_key", "copies_of")


def parse_lines(docs: DataFrame) -> DataFrame:
    """(row, text_key, line_no, templates) of every line of ``docs`` (doc_id, text) that has a token."""
    texts = docs.select(_row_key().alias("row"), _text_key().alias("text_key"), F.split("text", "\n").alias("_lines"))
    lines = texts.select("row", "text_key", F.posexplode("_lines").alias("line_no", "_line"))
    lines = lines.where(_has_token(F.col("_line")))
    # Few lines have a digit or other white space than single spaces; only those take the slow expressions.
    line = F.col("_line")
    odd = reduce(Column.__or__, map(line.contains, ("  ", *_OTHER_SPACES)), line.startswith(" ") | line.endswith(" "))
    plain = F.when(odd, F.btrim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))).otherwise(line)
    lines = lines.select("row", "text_key", "line_no", plain.alias("_line"))
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, _WITH_DIGIT, "<*>"))  # null without a digit
    lines = lines.select("row", "text_key", "line_no", "_line", _token_count(line).alias("n_tokens"), masked.alias("_masked"))
    # A line of mostly variable fields, such as a row of numbers, is no template and stays as it is.
    fields = F.regexp_count("_masked", F.lit(r"(?<!\S)<\*>(?!\S)"))
    worded = F.when(fields * 2 <= F.col("n_tokens"), F.col("_masked")).otherwise(line)
    lines = lines.select("row", "text_key", "line_no", "n_tokens", worded.alias("_line"))
    # Tokens are counted from an end of the string each time, so fields are cut from halves; the first takes the leading tokens along.
    size, keys = F.col("n_tokens"), ("row", "text_key", "line_no", "n_tokens")
    lines = lines.select(*keys, _tokens("_line", F.lit(DEPTH)).alias("_lead"),
                         _tokens("_line", _end(2)).alias("_left"), _tokens("_line", _end(2) - size).alias("_right"))
    fields = (_tokens("_left", _end(1)), _tokens("_left", _end(1) - _end(2)),
              _tokens("_right", _end(3) - _end(2)), _tokens("_right", _end(3) - size))
    names = [f"_field{k}" for k in range(FIELDS)]
    lines = lines.select(*keys, "_lead", *(F.xxhash64(part).alias(name) for part, name in zip(fields, names)))
    return lines.select("row", "text_key", "line_no", _templates(size, "_lead", names).alias("templates"))


def _token_count(line: Column) -> Column:
    """Tokens of a line that has single spaces between them."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def find_recurring_lines(docs: DataFrame, folder: str, documents: int = 3) -> DataFrame:
    """(row, lines): numbers of the lines to drop from each document.

    A template recurs when ``documents`` or more have it, copies of one text
    counted once.
    """
    lines = commit_table(parse_lines(docs), f"{folder}/lines")
    forms = lines.select("row", "line_no", F.explode("templates").alias("template"))
    origin = F.coalesce("copies_of", "text_key").alias("origin")
    origins = join_spread(lines, find_copies(docs, folder), "text_key", spread_by="row", how="left", replicas=8)
    recurring = origins.select(origin, F.explode("templates").alias("template")).distinct().groupBy("template").count()
    recurring = recurring.where(F.col("count") >= documents)
    found = join_spread(forms, recurring.select("template"), "template", spread_by="row", how="left_semi")
    return found.groupBy("row").agg(F.collect_set("line_no").alias("lines"))


def drop_recurring_lines(docs: DataFrame, folder: str, documents: int = 3) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_dropped_lines``."""
    found = commit_table(find_recurring_lines(docs, folder, documents), f"{folder}/dropped")
    held = docs.select(_row_key().alias("row"), F.struct("*").alias("doc"), "text", F.split("text", "\n").alias("all"))
    joined = held.join(found.hint("merge"), "row", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "lines")
    text = F.array_join(F.transform(kept, lambda i: F.get("all", i)), "\n")
    others = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("text", "n_dropped_lines")]
    return joined.select(
        "doc", F.when(F.col("lines").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_dropped_lines")).select(*others, "text", "n_dropped_lines")

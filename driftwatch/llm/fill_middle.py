"""Fill-in-the-middle examples: texts cut in three and put back together in another order.

A text is a sequence of units, each a word with the white space before it.  A
count of the units gives the range of the two cuts; a pattern made for the row,
``(unit{a})(unit{b - a})(rest)`` with possessive quantifiers, then takes prefix,
middle and suffix in a single match and writes them in the new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.workspace import SPACE, WORD

UNIT = f"{SPACE}*{WORD}|{SPACE}+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_ANY_MARKER = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def _draw(digest: Column, number: int) -> Column:
    """The ``number``-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, rate: int = 50, suffix_first_rate: int = 80, seed: int = 42, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` units, ``form``, ``output``, ``prefix_chars``, ``middle_chars``.

    ``rate`` per cent of the texts are cut, and ``suffix_first_rate`` per cent
    of those get the form ``spm``, suffix first, the others ``psm``.  Draws
    depend on the id and ``seed`` alone; a null id draws like an empty one.
    Empty and null texts, and texts that hold a marker already, stay ``plain``:
    they are their own output and have null lengths.  Repeated rows are treated
    alike, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"), digest.alias("digest"))
    first, second, cut, order = (_draw(F.col("digest"), i) for i in range(4))
    whole = (F.col("text") == "") | F.col("text").rlike(_ANY_MARKER) | (cut % 100 >= rate)
    form = F.when(whole, PLAIN).when(order % 100 < suffix_first_rate, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cuts = (first % (F.col("n") + 1), second % (F.col("n") + 1))
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("start"), F.greatest(*cuts).alias("end"))

    def units(count: Column) -> list[Column]:
        return [F.lit(f"((?:{UNIT}){{"), count.cast("string"), F.lit("}+)")]

    pattern = F.concat(F.lit(r"(?s)\A"), *units(F.col("start")), *units(F.col("end") - F.col("start")), F.lit(r"(.*)\z"))
    layout = F.when(F.col("form") == SUFFIX_FIRST, f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, layout))
    rows = rows.select("doc_id", "n", "form", output.alias("output"))
    prefix, middle, _ = _parts(F.col("output"), F.col("form"))
    lengths = [F.when(F.col("form") != PLAIN, F.length(part)).cast("long") for part in (prefix, middle)]
    return rows.select("*", lengths[0].alias("prefix_chars"), lengths[1].alias("middle_chars"))


def _parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of an output that is not plain."""
    after = F.split(output, _ANY_MARKER, -1)
    suffix_first = form == SUFFIX_FIRST
    prefix = F.when(suffix_first, F.get(after, F.lit(2))).otherwise(F.get(after, F.lit(1)))
    suffix = F.when(suffix_first, F.get(after, F.lit(1))).otherwise(F.get(after, F.lit(2)))
    return prefix, F.get(after, F.lit(3)), suffix


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    return F.when(form == PLAIN, output).otherwise(F.concat(*_parts(output, form)))

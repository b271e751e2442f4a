"""Words that are misspellings of others, found by walking tries of all words as joins.

A trie's nodes are beginnings of words, named by their text, and its edges carry the
characters between two depths. All words walk down together, one level in each round:
a word branches off its own path by one inserted, deleted or replaced character, and
from there on must follow a path of the trie exactly. Of two words one edit apart, one
half is equal, so a trie of the reversed words finds edits in the first half and no word
has to branch off near a root, where every edge is taken.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import staged

SHORTEST = 7
OFTEN = 2
COUNTED_AT_ONCE = 500_000
# As Latin-1: A to Z in lower case, other letters of the alphabet kept, all else a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def word_counts(documents: DataFrame, shortest: int = SHORTEST, often: int = OFTEN) -> DataFrame:
    """``word`` and its occurrences ``n`` over all whole texts, where it has ``often`` at least.

    Words are runs of A to Z, a to z and U+00C0 to U+00FF with at least ``shortest``
    characters; only A to Z are lower-cased. Null texts have none, repeated rows count
    each time, and other columns are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    words = text.as_py().encode("latin-1", "replace").translate(_LETTERS).split()
                    found.update([word for word in words if len(word) >= shortest])
                if len(found) >= COUNTED_AT_ONCE:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in found]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= often)


def _width(depth: int) -> int:
    """Characters on the edges below a depth: one near the root, more further down, so that long words take few rounds."""
    return max(1, depth // 3)


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """All pairs ``word``, ``near`` that differ by one inserted, deleted or replaced character.

    ``words`` has a column ``word`` of distinct texts of at least ``shortest``
    characters. A walking word finds longer words, and of those with its own length the
    ones after it in code-point order; each pair is then returned both ways.
    """
    length = F.length("word")
    paths = staged(
        words.select(F.lit(False).alias("backward"), F.col("word").alias("text"), F.floor(length / 2).alias("equal")).unionByName(
            words.select(F.lit(True).alias("backward"), F.reverse("word").alias("text"), F.ceil(length / 2).alias("equal"))
        ),
        "trie-paths",
    )
    longest = paths.agg(F.max(F.length("text"))).first()[0] or 0
    depth, carried, found = shortest // 2, None, []
    while depth <= longest:
        width = _width(depth)
        here = paths.where(F.length("text") >= depth).withColumn("node", F.substring("text", 1, depth))
        edges = here.select("backward", "node", F.substring("text", depth + 1, width).alias("label")).distinct()
        walked = _branch_off(here.where(F.col("equal") < depth + width), edges, depth, width)
        if carried is not None:
            # After its edit, a word can only take the edge that its next characters name.
            asked = carried.withColumn("label", F.substring("text", F.col("position") + 1, width))
            walked = walked.unionByName(asked.join(edges, ["backward", "node", "label"]).withColumn("position", F.col("position") + width))
        ended = F.length("label") < width
        walked = staged(walked.select("backward", "text", "position", F.concat("node", "label").alias("node"), ended.alias("ended")), "trie-frontier")
        found.append(walked.where("ended"))
        carried = walked.where("not ended").drop("ended")
        depth += width
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    word, near = (F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "node"))
    both_ways = F.array(F.struct(word.alias("word"), near.alias("near")), F.struct(near.alias("word"), word.alias("near")))
    return pairs.select(F.explode(both_ways).alias("pair")).select("pair.*").distinct()


def _branch_off(here: DataFrame, edges: DataFrame, depth: int, width: int) -> DataFrame:
    """States of words that leave their own path at ``depth`` with one edit.

    An edge shorter than ``width`` ends a word there; then all that is left of the
    walking word must be one edit from it. Otherwise the edge uses up as many characters
    of the walking word, or one less.
    """

    def leads_to(piece: Column) -> Column:
        later = (F.length("label") > F.length(piece)) | (F.col("label") > piece)
        return (F.length("label") >= F.length(piece)) & later & (F.levenshtein(piece, F.col("label"), 1) == 1)

    at_end = F.when(leads_to(F.expr(f"substring(text, {depth + 1})")), F.array(F.length("text")))
    steps = [F.when((F.length("text") >= depth + used) & leads_to(F.substring("text", depth + 1, used)), depth + used) for used in (width - 1, width)]
    positions = F.when(F.length("label") < width, at_end).otherwise(F.array_compact(F.array(*steps)))
    branched = here.join(edges, ["backward", "node"]).where(F.col("label") != F.substring("text", depth + 1, width))
    return branched.select("backward", "node", "label", "text", F.explode(positions).alias("position"))


def spelling_variants(words: DataFrame, times: int = 10, shortest: int = SHORTEST) -> DataFrame:
    """Every word with the more usual word that it is a spelling of.

    ``words`` has distinct ``word`` texts of at least ``shortest`` characters with their
    number of occurrences ``n``. A word's ``form`` is the most frequent word one edit
    away (ties: the smallest in code-point order) if that occurs at least ``times`` as
    often, else null, as is ``form_n``. ``root`` follows forms to the last one, and is
    the word itself without any. ``n_near`` counts the words one edit away.
    """
    words = staged(words.select("word", "n"), "word-counts")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, shortest).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= times * F.col("n")
    formed = staged(
        words.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word. Each round doubles the steps taken, and forms get ever more frequent, so rounds are few."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = staged(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")

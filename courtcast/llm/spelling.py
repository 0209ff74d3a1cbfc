"""Group the spelling variants of words: which words differ by one letter, and which form is usual.

Near words are found by walking a trie of the vocabulary, one letter of depth at a time. A node is a
beginning that words share; a state is a word, a node and the letters that are still to come. Words
walk along their own beginnings. Past the middle of a word, its state also branches to the children
of its node with one letter replaced, inserted or deleted; from there on all letters have to match.
A second trie holds the words backwards and finds the changes in their first halves, so that states
never branch near the root, where all words meet. Nodes with few words below them end the walk: their
words are compared directly.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.common import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
FEW = 100  # words below a node that are compared directly


def text_words(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word): each run of Latin letters in each text, with A-Z in lower case. NULL and empty
    texts have none."""
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return documents.select(doc_id, F.explode(F.regexp_extract_all(plain, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the words with ``min_chars`` letters and ``min_count`` occurrences at least."""
    long_enough = words.where(F.length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _from(text: str, start: int) -> Column:
    """What follows the first ``start`` letters."""
    return F.substring(text, start + 1, 2**31 - 1)


def near_words(words: DataFrame, few: int = FEW) -> DataFrame:
    """(word, other): each two words that one inserted, deleted or replaced letter tells apart, both
    ways round. ``words`` holds a word once.

    The walk takes as many steps as ``few`` words have first letters in common.
    """
    half = F.floor(F.length("word") / 2)
    # Keys begin with a mark for their direction, so that the two tries share no node.
    forwards = F.struct(F.concat(F.lit(">"), "word").alias("key"), (half + 1).alias("fixed"))
    backwards = F.struct(F.concat(F.lit("<"), F.reverse("word")).alias("key"), (F.length("word") - half + 1).alias("fixed"))
    keys = stored(words.select(F.inline(F.array(forwards, backwards))), "spelling-keys")
    depth = keys.agg(F.min("fixed")).first()[0]
    if depth is None:
        return words.select("word", F.col("word").alias("other"))

    members = keys
    edited = keys.limit(0).select("key", F.col("key").alias("node"), F.col("key").alias("rest"))
    compared, wanted = [], []
    while True:
        members = members.withColumn("node", F.substring("key", 1, depth))
        letter = F.substring("key", depth + 1, 1)
        nodes = members.groupBy("node").agg(F.count(F.lit(1)).alias("below"), F.collect_set(letter).alias("letters"))
        nodes = stored(nodes, "spelling-nodes")  # letters: an alphabet at most
        crowded = nodes.where(F.col("below") > few)

        compared.append(members.join(nodes.where(F.col("below") <= few).select("node"), "node"))
        states = edited.join(nodes.select("node", "below"), "node")  # other nodes don't exist
        ends = (F.col("below") <= few) | (F.col("rest") == "")
        wanted.append(states.where(ends).select("key", F.concat("node", "rest").alias("other")))
        if crowded.isEmpty():
            break

        members = stored(members.join(crowded, "node"), "spelling-members")
        branching = members.where(F.col("fixed") <= depth)
        deleted = branching.where(F.length("key") > depth).select("key", "node", _from("key", depth + 1).alias("rest"))
        wanted.append(deleted.where("rest = ''").select("key", F.col("node").alias("other")))
        going_on = states.where(~ends).select("key", "node", "rest").unionByName(deleted.where("rest <> ''"))
        others = F.array_except("letters", F.array(letter, F.lit("")))
        changed = branching.select("key", "node", F.explode(others).alias("letter"))
        inserted = F.struct(_from("key", depth).alias("rest"))
        replaced = F.struct(_from("key", depth + 1).alias("rest"))
        both = F.when(F.length("key") > depth, F.array(inserted, replaced)).otherwise(F.array(inserted))
        edited = stored(
            going_on.select("key", F.concat("node", F.substring("rest", 1, 1)).alias("node"), _from("rest", 1).alias("rest"))
            .unionByName(changed.select("key", F.concat("node", "letter").alias("node"), F.inline(both))),
            "spelling-states",
        )
        members = members.where(F.length("key") > depth).select("key", "fixed")
        depth += 1

    a, b = (functools.reduce(DataFrame.unionByName, compared).select("key", "node").alias(x) for x in "ab")
    alike = (
        (F.col("a.node") == F.col("b.node"))
        & (F.abs(F.length("a.key") - F.length("b.key")) <= 1)
        & (F.levenshtein("a.key", "b.key", 1) == 1)
    )
    found = a.join(b, alike).select("a.key", F.col("b.key").alias("other"))
    reached = functools.reduce(DataFrame.unionByName, wanted).join(keys.select(F.col("key").alias("other")), "other")
    pairs = found.unionByName(reached.select("key", "other"))

    def word(key: str) -> Column:
        return F.when(F.startswith(key, F.lit("<")), F.reverse(_from(key, 1))).otherwise(_from(key, 1))

    return pairs.select(word("key").alias("word"), word("other").alias("other")).where("word <> other").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): follow the forms to the last one. Each round doubles the steps
    that are taken, and a form is at least twice as frequent as its word, so a few rounds do."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        links = stored(links, "spelling-roots")


def group_variants(counts: DataFrame, times: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row (word, n) of ``counts``.

    A word's form is the most frequent of its near words (of equals, the first in code-point order),
    if that is at least ``times`` (2 or more) as frequent as the word itself, else NULL. The root is
    the last form of a chain of forms, or the word itself. A table without rows gives none.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    counts = stored(counts.select("word", "n"), "spelling-words")
    others = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    first = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(counts.select("word")).join(others, "other").groupBy("word")
    near = near.agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    usual = -F.col("first.less") >= times * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("first.other")).alias("form"),
        F.when(usual, -F.col("first.less")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

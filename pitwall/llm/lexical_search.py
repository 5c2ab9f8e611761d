"""Ranked word search for a set of query texts over all documents.

Documents are restricted to the words that some query text has, with the most
frequent word first, and put into a tree in which equal beginnings share a
path. Every subtree knows how often each word occurs in one of its documents at
most, and its smallest length factor. Together they bound every score below it,
so a depth-first search skips the branches that cannot reach the best documents
found so far.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import text_key
from pitwall.session import materialize

#: Query texts are searched together until they have this many different words. Bounds the size of the trees.
WORDS_AT_ONCE = 20_000
#: Branches with this many documents at most are not divided further.
LEAF = 64
#: Words on a path; documents that agree on all of them are divided by count.
DEPTH = 32
#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and of any character beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class DocumentTree:
    """A tree over the documents of one batch.

    ``owner``, ``word`` and ``times`` list how often which document has which
    word, words numbered by falling frequency; ``factor`` is each document's
    length factor. Every document has at least one word.
    """

    def __init__(self, owner: np.ndarray, word: np.ndarray, times: np.ndarray, factor: np.ndarray, n_words: int) -> None:
        order = np.lexsort((word, owner))
        owner, word, times = owner[order], word[order], times[order]
        starts = np.searchsorted(owner, np.arange(len(factor) + 1))
        place = np.arange(len(owner)) - starts[owner]
        paths = np.full((len(factor), DEPTH), -1, np.int32)
        paths[owner[place < DEPTH], place[place < DEPTH]] = word[place < DEPTH]
        #: Documents in the order of their paths.
        self.documents = np.lexsort(paths.T[::-1])
        paths = paths[self.documents]
        sizes = np.diff(starts)[self.documents]
        self._starts = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(self._starts[-1]) + np.repeat(starts[self.documents] - self._starts[:-1], sizes)
        self._word, times = word[take], times[take]
        factor = factor[self.documents]
        self._gain = (1_000_000_000 * times) // (1000 * times + 20 * np.repeat(factor, sizes))
        self.children: list[list[int]] = []
        self.spans: list[tuple[int, int]] = []
        bounds: list[np.ndarray] = []

        def grow(low: int, high: int, depth: int) -> tuple[int, np.ndarray, int]:
            """Add the branch of documents ``low`` to ``high``; returns its number, most occurrences of every word and smallest factor."""
            number = len(self.children)
            self.children.append([])
            self.spans.append((low, high))
            bounds.append(None)
            if high - low <= LEAF:
                inside = slice(self._starts[low], self._starts[high])
                most = np.zeros(n_words, np.int64)
                np.maximum.at(most, self._word[inside], times[inside])
                least = int(factor[low:high].min())
            else:
                while depth < DEPTH and paths[low, depth] == paths[high - 1, depth]:
                    depth += 1
                cuts = range(low + LEAF, high, LEAF) if depth == DEPTH else np.flatnonzero(np.diff(paths[low:high, depth])) + low + 1
                parts, start, end = [], low, low
                for cut in [*cuts, high]:
                    # Small branches beside each other share a leaf.
                    if cut - start > LEAF and end > start:
                        parts.append((start, end))
                        start = end
                    end = int(cut)
                parts.append((start, end))
                grown = [grow(a, b, min(depth + 1, DEPTH) if b - a > LEAF else depth) for a, b in parts]
                self.children[number] = [branch[0] for branch in grown]
                most = np.maximum.reduce([branch[1] for branch in grown])
                least = min(branch[2] for branch in grown)
            bounds[number] = ((1_000_000_000 * most) // (1000 * most + 20 * least)).astype(np.int32)
            return number, most, least

        grow(0, len(factor), 0)
        self._bounds = np.stack(bounds)

    def search(self, words: np.ndarray, every: np.ndarray, enough: Callable[[], int]) -> Iterator[tuple[list[int], list[int]]]:
        """Yield documents and their scores, branch by branch, as far as they score ``enough()``.

        ``every`` has the weight of each word, 0 for all but ``words``.
        """
        limits = self._bounds[:, words].astype(np.int64) @ every[words]
        todo = [0]
        while todo:
            branch = todo.pop()
            if limits[branch] < enough():
                continue
            if self.children[branch]:
                # The most promising branch comes first.
                todo += sorted(self.children[branch], key=limits.__getitem__)
                continue
            low, high = self.spans[branch]
            inside = slice(self._starts[low], self._starts[high])
            scores = np.add.reduceat(every[self._word[inside]] * self._gain[inside], self._starts[low:high] - self._starts[low])
            good = np.flatnonzero(scores >= enough())
            yield self.documents[low + good].tolist(), scores[good].tolist()


def _search_together(vectors: DataFrame, items: list[list[bytes]], vocabulary: dict[bytes, int], best: int) -> DataFrame:
    """The best documents in each part of ``vectors`` for a group of items, given by their words."""
    n_documents, n_words = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = vectors.select(F.explode("words").alias("word")).groupBy("word").count().toPandas()
    held = np.zeros(len(vocabulary), np.int64)
    held[counts["word"].to_numpy(np.int64)] = counts["count"]
    weight = np.array([floor(1000 * log((2 * n_documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    # Words are numbered anew, the most frequent first.
    order = np.argsort(-held, kind="stable")
    number = np.empty(len(held), np.int64)
    number[order] = np.arange(len(held))
    weight = weight[order]
    queries = [number[[vocabulary[word] for word in words]] for words in items]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[list[tuple]] = [[] for _ in queries]
        every = np.zeros(len(number), np.int64)
        for frame in frames:
            sizes = frame["words"].map(len).to_numpy()
            tree = DocumentTree(
                np.repeat(np.arange(len(frame)), sizes), number[np.concatenate(frame["words"].to_numpy())],
                np.concatenate(frame["times"].to_numpy()).astype(np.int64),
                50 + (50 * frame["n"].to_numpy() * n_documents) // n_words, len(number),
            )
            # In the order of equal scores.
            names = list(zip(frame["missing"].tolist(), frame["doc_id"].tolist(), frame["text_key"].tolist()))
            for words, top in zip(queries, found):
                every[words] = weight[words]
                for documents, scores in tree.search(words, every, lambda top=top: -top[-1][0] if len(top) == best else 1):
                    for document, score in zip(documents, scores):
                        hit = (-score, *names[document])
                        if len(top) < best or hit < top[-1]:
                            insort(top, hit)
                            del top[best:]
                every[words] = 0
        rows = [(item, None if missing else doc, key, -score) for item, top in enumerate(found) for score, missing, doc, key in top]
        if rows:
            yield pd.DataFrame(rows, columns=["item", "doc_id", "text_key", "score"]).astype({"doc_id": object})

    id_type = vectors.schema["doc_id"].dataType
    # A missing id would turn whole numbers into fractions on the way.
    filled = vectors.where(F.size("words") > 0).withColumns(
        {"missing": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.lit(0).cast(id_type))}
    )
    return filled.mapInPandas(search, f"item int, doc_id {id_type.simpleString()}, text_key long, score long")


def best_documents(
    docs: DataFrame, items: DataFrame, best: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``best`` documents with the highest scores for every item.

    A word's weight is 1000 times the natural logarithm of (2N + 2) / (2df + 1),
    rounded down, for N documents with words of which df have this one. A
    document scores, for each different word of the item that occurs tf times
    in it, the weight times 10^9 tf / (1000 tf + 20 m), where m is 50 plus 50
    times its length in words over the mean length; divisions round down.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` above 0;
    equal scores are ranked by id, missing ids last. Items without words, NULL
    ones included, have no rows, and neither have documents without words.
    Repeated documents are ranked each; items repeated whole count once, and
    items that share an id are ranked apart. Texts are searched whole. Empty
    tables give no rows; other columns are ignored.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    id_type = items.schema[item_id].dataType.simpleString()
    spark = docs.sparkSession

    def groups() -> Iterator[tuple[list[tuple], dict[bytes, int]]]:
        together, vocabulary = [], {}
        for row in wanted.toLocalIterator():
            if words := sorted({*words_of(row["text"])}):
                together.append((len(together), row["item_id"], row["text"], words))
                for word in words:
                    vocabulary.setdefault(word, len(vocabulary))
            if len(vocabulary) >= WORDS_AT_ONCE:
                yield together, vocabulary
                together, vocabulary = [], {}
        yield together, vocabulary

    def search(together: list[tuple], vocabulary: dict[bytes, int]) -> DataFrame:
        @F.pandas_udf("n long, words array<int>, times array<int>")
        def vector(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for own in texts:
                words = words_of(own)
                times = Counter(map(vocabulary.get, words))
                times.pop(None, None)
                rows.append((len(words), [*times], [*times.values()]))
            return pd.DataFrame(rows, columns=["n", "words", "times"])

        vectors = materialize(
            named.select("doc_id", text_key("text").alias("text_key"), vector("text").alias("v")).select("doc_id", "text_key", "v.*"),
            "lexical_search",
        )
        names = spark.createDataFrame([item[:3] for item in together], f"item int, item_id {id_type}, item_text string")
        return _search_together(vectors, [item[3] for item in together], vocabulary, best).join(names, "item")

    hits = reduce(DataFrame.unionByName, [search(*group) for group in groups()])
    # Every task found the best documents of its own part. They are merged in two steps, so no item's hits meet in one task.
    item, order = ["item_id", "item_text"], [F.desc("score"), F.asc_nulls_last("doc_id"), "text_key"]
    some = Window.partitionBy(*item, F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(64))).orderBy(*order)
    return (
        hits.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy(*item).orderBy(*order))).where(F.col("rank") <= best)
        .select("item_id", "rank", "doc_id", "score")
    )

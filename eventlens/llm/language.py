"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text is built. A text is
parsed greedily into the longest phrases that occur in that language's text;
the language that needs the fewest phrases describes the text best. Each
phrase costs about ``log2`` of the labelled text's length in bits, which turns
the phrase counts into a score between 0 and 1.

The labelled text is a bounded sample (``documents_per_language`` whole
documents and ``letters_per_language`` letters of them); prediction reads
every text whole. Long texts are parsed in blocks of 512 letters side by side.

Defined results: ``und`` with score 0 for a null text, a text without a
letter, or if nothing is labelled; on equal phrase counts the first language
in code-point order; repeated rows get equal predictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import small_batches, whole_row
from eventlens.llm.words import pieces

UNKNOWN = "und"
BLOCK = 512
SLICE = 4_000_000
GAP, OTHER = 0, 1  # codes of what separates words and of letters no sample has


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _codes(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Letters as codes; whatever lies between words becomes one gap."""
    codes = alphabet[_points(text)]
    gap = codes == GAP
    return codes[~(gap & np.roll(gap, 1))] if len(codes) > 1 else codes


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """The automaton of all substrings as a table: ``table[state, code]`` is the next state, or -1."""
    edges, link, length = [{}], [-1], [0]
    last = 0
    for c in codes:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] != length[p] + 1:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    table = np.full((len(edges), width), -1, dtype=np.int32)
    for state, out in enumerate(edges):
        for c, to in out.items():
            table[state, c] = to
    return table


@lru_cache(maxsize=1)
def _parsers(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The alphabet, and per language a table that parses greedily, and a phrase's bits.

    Entries hold the next state, doubled. The lowest bit is set where a phrase
    begins: at the start, and where the automaton has no way on, so that the
    letter is read from the start again.
    """
    letters = _is_letter()
    seen, counts = np.unique(np.concatenate([_points(t) for _, t in samples]), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    known = [p for p in seen[order] if letters[p]][:250]
    alphabet = np.where(letters, OTHER, GAP).astype(np.uint8)
    alphabet[known] = np.arange(2, 2 + len(known))
    tables, bits = [], []
    for _, text in samples:
        codes = _codes(text, alphabet)
        table = suffix_automaton(codes.tolist(), 2 + len(known))
        start = np.where(table[0] < 0, 0, table[0]) * 2 + 1
        parser = np.where(table < 0, start, table * 2)
        parser[0] = start
        tables.append(parser.astype(np.int32).ravel())
        bits.append(np.log2(max(len(codes), 2)))
    return alphabet, tables, np.array(bits)


def phrase_counts(texts: list[np.ndarray], tables: list[np.ndarray], width: int) -> np.ndarray:
    """Phrases each encoded text needs in each language; all blocks advance together."""
    owner, blocks = [], []
    for i, codes in enumerate(texts):
        for at in range(0, len(codes), BLOCK):
            owner.append(i)
            blocks.append(codes[at:at + BLOCK])
    counts = np.zeros((len(texts), len(tables)))
    if not blocks:
        return counts
    sizes = np.array([len(b) for b in blocks])
    order = np.argsort(-sizes, kind="stable")
    letters = np.zeros((BLOCK, len(blocks)), dtype=np.uint8)
    for column, b in enumerate(order):
        letters[:sizes[b], column] = blocks[b]
    running = np.searchsorted(-sizes[order], -np.arange(BLOCK), side="left")
    for k, table in enumerate(tables):
        state = np.zeros(len(blocks), dtype=np.int32)
        phrases = np.zeros(len(blocks), dtype=np.int32)
        for at in range(int(sizes.max())):
            n = running[at]
            step = table[(state[:n] >> 1) * width + letters[at, :n]]
            state[:n] = step
            phrases[:n] += step & 1
        np.add.at(counts[:, k], np.array(owner)[order], phrases)
    return counts


def _predict(samples, kept: list[str]) -> callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = samples.value
        alphabet, tables, bits = _parsers(learned) if learned else (None, [], None)
        for batch in pieces(batches):
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            texts = batch.column("text")
            pending, rows, size = [], [], 0
            for i in range(len(batch)):
                text = texts[i].as_py() if tables else None
                codes = _codes(text, alphabet) if text else np.empty(0, np.uint8)
                if codes.any():
                    pending.append(codes)
                    rows.append(i)
                    size += len(codes)
                if pending and (size >= SLICE or i == len(batch) - 1):
                    cost = phrase_counts(pending, tables, len(tables[0]) and int(alphabet.max()) + 1) * bits
                    best = cost.argmin(axis=1)
                    share = 1 / np.exp2(np.minimum(cost.min(axis=1, keepdims=True) - cost, 0)).sum(axis=1)
                    for row, k, s in zip(rows, best, share):
                        names[row], scores[row] = learned[k][0], s
                    pending, rows, size = [], [], 0
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*kept, "lang_pred", "score"])
    return predict


def labelled_samples(docs: DataFrame, usable: Column, documents_per_language: int = 200,
                     letters_per_language: int = 40_000) -> tuple[tuple[str, str], ...]:
    """A bounded sample of labelled text per language: (language, text), by language.

    The ``documents_per_language`` different texts with the smallest hashes,
    however often each occurs; each adds an equal share of the letters, from
    its start.
    """
    share = letters_per_language // documents_per_language
    labelled = (docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                .select("lang", F.substring("text", 1, 4 * share).alias("text"), F.xxhash64("text").alias("pick")))
    # hashes alone are ranked, so that only the chosen texts are shuffled
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    chosen = (labelled.select("lang", "pick").distinct().withColumn("place", place)
              .where(F.col("place") <= documents_per_language).drop("place"))
    rows = (labelled.join(F.broadcast(chosen), ["lang", "pick"])
            .groupBy("lang", "pick").agg(F.min("text").alias("text")).collect())
    texts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["pick"])):
        texts.setdefault(r["lang"], []).append(r["text"])
    return tuple((lang, _joined(parts, letters_per_language)) for lang, parts in texts.items())


def _joined(parts: list[str], letters: int) -> str:
    """The parts in turn, each cut so that together they have about ``letters`` letters."""
    share = max(letters // max(len(parts), 1), 1)
    return "\n".join(p[:share] for p in parts)


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], row: Column, with_text: bool = False) -> DataFrame:
    """The language of each ``text``: ``row`` (a struct of what to keep), ``lang_pred`` and ``score``.

    Texts are returned only on request, and travel once: ``row`` should not hold them.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    source = docs.select(row.alias("row"), "text")
    kept = ["row", "text"] if with_text else ["row"]
    columns = ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in kept)
    return source.mapInArrow(_predict(shared, kept), f"{columns}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Documents kept apart from learning: every third by the checksum of the id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    samples = labelled_samples(docs, ~held_out(F.col("doc_id")))
    return identify(docs, samples, F.struct("doc_id")).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no recognisable language."""
    others = whole_row(docs.drop("text"))
    found = identify(docs, labelled_samples(docs, F.lit(True)), others, with_text=True)
    return found.where(F.col("lang_pred") != UNKNOWN).select(
        *[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])

"""Token ids and token counts of texts, from the vocabulary files of public tokenizers."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm.tables import documents
from pulsemart.llm.words import slices

#: How byte-level vocabularies of this family cut a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte-level vocabularies write these bytes as themselves and the others as code points from 256.
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: A worker forgets its pre-tokens when it holds so many.
CACHE_ENTRIES = 400_000
#: The shared table holds so many frequent pre-tokens; each task names so many.
TABLE_ENTRIES, TASK_ENTRIES = 50_000, 2_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache
def byte_level_encoding(path: str):
    """A tiktoken encoding with the ids of a byte-level BPE tokenizer.json.

    It merges in the order of the ids, as such files do, and is several times as fast. Strings of
    special tokens inside a text become those tokens.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = spec["pre_tokenizer"]
    if spec["normalizer"] or steps["type"] != "ByteLevel" or steps["add_prefix_space"] or spec["model"]["type"] != "BPE":
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    others = [x for x in range(256) if x not in PLAIN_BYTES]
    byte = {chr(x): x for x in PLAIN_BYTES} | {chr(256 + i): x for i, x in enumerate(others)}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache
def whole_tokenizer(path: str):
    """The tokenizer as its own library reads it."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of a text by a byte-level tokenizer.json, whatever the text's length.

    The fast encoding gives up on white space of about a million characters in a row; such texts are
    encoded by the tokenizer's own library, which gives the same ids more slowly.
    """
    try:
        return byte_level_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(whole_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


class PretokenLengths(dict):
    """Tokens in each white-space-separated piece of text; encodes a piece when first asked for it."""

    def __init__(self, path: str, known: dict[bytes, int]):
        super().__init__(known)
        self.known = known
        self.tokenizer = whole_tokenizer(path)
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: bytes) -> int:
        count = self.tokens(piece.decode())
        if len(self) >= CACHE_ENTRIES + len(self.known):
            self.clear()
            self.update(self.known)
        if len(piece) <= 64:
            self[piece] = count
        return count

    def tokens(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        pieces = lowered(text)
        if any(x in pieces for x in self.special):
            return self.tokens(text)
        return sum(map(self.__getitem__, pieces.split()))


def lowered(text: str) -> bytes:
    """UTF-8 with A to Z in lower case, as the counted tokenizers make them themselves."""
    return text.encode().lower()


def _frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()
    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            seen.update(lowered(text or "").split())
        if len(seen) > CACHE_ENTRIES:
            seen = Counter(dict(seen.most_common(CACHE_ENTRIES // 4)))
    top = [(k, n) for k, n in seen.most_common(TASK_ENTRIES) if len(k) <= 64]
    yield pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
    )


def white_space_cuts(path: str) -> None:
    """Fail unless the tokenizer ignores case and drops white space, so that pieces can be counted alone."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
    cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    if "Lowercase" not in steps or cuts.get("behavior") != "Removed" or not cuts.get("invert"):
        raise ValueError(f"{path} doesn't drop white space and case")


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Count the tokens of each text without shuffling texts or their words.

    docs: doc_id and text; other columns are left aside. path: a tokenizer.json that ignores case and
    drops white space; the driver ships it to the executors. Returns doc_id, n_bytes and n_tokens for
    each row; a null text counts as empty. A first pass finds frequent pre-tokens, from at most
    TASK_ENTRIES of each task; their lengths go to every worker. Any other pre-token is encoded where
    it stands and kept in the worker's cache. Both tiers only save time.
    """
    white_space_cuts(path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.select("text").mapInArrow(_frequent, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    lengths = PretokenLengths(path, {})
    context = docs.sparkSession.sparkContext
    table = context.broadcast({bytes(r.piece): lengths[bytes(r.piece)] for r in named.orderBy(F.desc("n"), "piece").limit(TABLE_ENTRIES).collect()})
    context.addFile(path)
    name = os.path.basename(path)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PretokenLengths(SparkFiles.get(name), table.value)
        for batch in slices(batches):
            texts = batch["text"].fill_null("")
            counts = [lengths.count(x) for x in texts.to_pylist()]
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")


def run_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens in each document, and whether they exceed a context of 2,048."""
    counts = count_tokens(documents(spark, source_dir), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)

"""Count byte-pair encoding (BPE) tokens without materialising them.

A word starts as one symbol per byte and each merge removes one, so its token count is the number
of symbols minus the number of merges. A min-heap yields the lowest-ranked adjacent pair and a
linked list tracks its neighbours, giving O(n log n) time for any word of n bytes.
"""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripline.llm.token_ids import byte_symbols
from tripline.llm.words import lengths_to_offsets, run_sums, make_text_udf
from tripline.operators.batches import Columns, to_vector

WORD_CACHE_SIZE = 300_000
SLICE_BYTES = 16 * 1024 * 1024

# Characters up to this code point are non-combining and classified alike in all Unicode versions.
MAX_PLAIN_CHAR = "\u024f"


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges, applying the lowest rank first and breaking ties left to right."""
    get_rank = ranks.get
    initial_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in initial_ranks if rank is not None]
    heapify(heap)
    # One sentinel terminates both ends of the linked list, as the last element is also index -1.
    symbols = [*symbols, None]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


def _split_pattern(spec: dict) -> str:
    """Validate that words can be counted independently and return the pre-tokenizer regex."""
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    suffixes = "", model.get("end_of_word_suffix") or ""
    if not (
        model["type"] == "BPE"
        and all(
            byte + suffix in model["vocab"]
            for byte in ByteLevel.alphabet()
            for suffix in suffixes
        )
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (steps[1]["use_regex"] or steps[1]["add_prefix_space"])
        and not regex.search(steps[0]["pattern"]["Regex"], " \n")
    ):
        raise ValueError(
            "expected a byte-pair tokenizer over bytes that drops white space"
        )
    return steps[0]["pattern"]["Regex"]


class _TokenCounter:
    """Count tokens from merge ranks, using the tokenizer only to normalise and pre-tokenize."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.find_pieces = regex.compile(_split_pattern(spec)).findall
        preprocessor = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self.split = preprocessor.pre_tokenizer.pre_tokenize_str
        self.normalised = [
            self.normalise(chr(code)) for code in range(ord(MAX_PLAIN_CHAR) + 1)
        ]
        self.symbols = byte_symbols()
        self.word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self.between_special = re.compile(
            "|".join(map(re.escape, special_tokens[::-1])) or "(?!)"
        ).split
        self.piece_tokens = lru_cache(WORD_CACHE_SIZE)(self._piece_tokens)

    def _piece_tokens(self, piece: str) -> int:
        return len(piece) - count_merges(
            [*piece[:-1], piece[-1] + self.word_end], self.ranks
        )

    def _pieces(self, word: str) -> list[str]:
        """Pre-tokenize a word into independently merged pieces, with one symbol per byte."""
        if not word.isascii() and max(word) > MAX_PLAIN_CHAR:
            return [piece for piece, _ in self.split(self.normalise(word))]
        pieces = self.find_pieces(word.translate(self.normalised))
        return [
            piece.encode().decode("latin-1").translate(self.symbols) for piece in pieces
        ]

    def _word_tokens(self, word: str) -> int:
        parts = self.between_special(word)
        num_tokens = len(parts) - 1
        for part in parts:
            num_tokens += sum(map(self.piece_tokens, self._pieces(part)))
        return num_tokens

    def __call__(self, texts: pa.Array) -> Columns:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        token_counts = np.fromiter(
            map(self._word_tokens, dict_encoded.dictionary.to_pylist()), np.int32
        )
        offsets = lengths_to_offsets(to_vector(words.value_lengths()))
        return {
            "n_bytes": to_vector(pc.binary_length(texts)),
            "n_tokens": run_sums(
                token_counts[to_vector(dict_encoded.indices)], offsets
            ),
        }


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for each row, without a shuffle.

    The tokenizer must be byte-level and drop whitespace, so that each distinct word in a batch
    is counted once. No special tokens are added; any already in the text count as one token each.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. A text of
    exactly `limit` tokens is not over the limit. Null ids and duplicate rows are preserved, empty
    input gives empty output, and other columns are ignored.
    """
    _TokenCounter(tokenizer_json)
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema_ddl = "n_bytes long, n_tokens long"
    count_udf = make_text_udf(
        lambda: _TokenCounter(broadcast_json.value), schema_ddl, SLICE_BYTES
    )
    counts_df = docs.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)

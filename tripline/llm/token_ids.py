"""Encode batches of texts to token ids, tokenizing each distinct word only once per batch."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripline.llm.words import lengths_to_offsets, text_bytes
from tripline.operators.batches import to_vector

# The pre-tokenization regex that byte-level tokenizers apply before merging.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Lead bytes of UTF-8 whitespace characters, plus the other ASCII control bytes below 0x20.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Rank-based merging can be quadratic in word length, so longer words fall back to `tokenizers`.
LONG_WORD_BYTES = 1024


def byte_symbols() -> list[str]:
    """Return each byte's vocab symbol: itself if printable, else the next code point above 255."""
    alphabet = sorted(ByteLevel.alphabet())
    substitutes = (symbol for symbol in alphabet if ord(symbol) > 255)
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _can_merge_by_rank(spec: dict, tokenizer: Tokenizer) -> bool:
    """Check whether merging pairs by lowest resulting id is equivalent to applying the merge list.

    This holds if ids increase in merge order and every token tokenizes to itself, because two
    adjacent symbols can then form a token only through its listed merge.
    """
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(name) for name in ("dropout", "end_of_word_suffix"))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        return False
    ids = [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
    tokenized_vocab = map(tokenizer.model.tokenize, model["vocab"])
    return ids == sorted(set(ids)) and all(
        len(tokens) == 1 for tokens in tokenized_vocab
    )


def build_rank_tables(
    tokenizer_json: str,
) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return the ranks and special tokens for `tiktoken`, or None if its ids could differ."""
    spec = json.loads(tokenizer_json)
    if not _can_merge_by_rank(spec, Tokenizer.from_str(tokenizer_json)):
        return None
    symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
    vocabulary = spec["model"]["vocab"].items()
    ranks = {
        token.translate(symbol_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary
    }
    return ranks, {token["content"]: token["id"] for token in spec["added_tokens"]}


class Encoder:
    """Encode texts with a `tokenizers` model, without added special tokens, padding or truncation.

    Given the output of `build_rank_tables`, merging uses `tiktoken`, which is four times as fast.
    """

    def __init__(
        self, tokenizer_json: str, rank_tables: tuple[dict, dict] | None = None
    ):
        self.tokenizer_json = tokenizer_json
        self.ranked = None
        if rank_tables:
            ranks, special_tokens = rank_tables
            self.ranked = tiktoken.Encoding(
                "ranked",
                pat_str=BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
            vocab = ranks | {
                token.encode(): token_id for token, token_id in special_tokens.items()
            }
            self.sizes = np.bincount(
                list(vocab.values()), list(map(len, vocab))
            ).astype(np.int32)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily on first use."""
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids as little-endian uint32. Texts must be non-null."""
        if self.ranked is None:
            return [self._encode_plainly(text) for text in texts.to_pylist()]
        # A space followed by a visible character always starts a token, so splitting there is safe.
        data, offsets = text_bytes(texts)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices] = ~_WHITESPACE_LEAD_BYTE_MASK[
            data[1:][space_indices]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        split_indices = to_vector(ids.offsets)[
            np.searchsorted(word_offsets, offsets[1:-1])
        ]
        return np.split(to_vector(ids.values), split_indices)

    def _encode_plainly(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )

    def _encode_by_rank(self, text: str) -> np.ndarray:
        return self.ranked.encode_to_numpy(text, allowed_special="all")

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode short, space-prefixed words in one batched call and the few others one by one."""
        data, offsets = text_bytes(words)
        sizes, starts = np.diff(offsets), offsets[:-1]
        batchable = (
            (data[starts] == ord(" ")) & (sizes > 1) & (sizes <= LONG_WORD_BYTES)
        )
        batchable[batchable] = ~_WHITESPACE_LEAD_BYTE_MASK[data[starts[batchable] + 1]]
        data, offsets = text_bytes(words.filter(batchable))
        ids = self._encode_by_rank(str(data, "utf-8"))
        batched_ids = pa.LargeListArray.from_arrays(
            lengths_to_offsets(self.sizes[ids]).searchsorted(offsets), ids
        )
        unbatched_ids = [
            (
                self._encode_plainly(word)
                if size > LONG_WORD_BYTES
                else self._encode_by_rank(word)
            )
            for word, size in zip(
                words.filter(~batchable).to_pylist(), sizes[~batchable]
            )
        ]
        inverse_order = np.argsort(np.argsort(~batchable, kind="stable"))
        return pa.concat_arrays(
            [batched_ids, pa.array(unbatched_ids, batched_ids.type)]
        ).take(inverse_order)

"""Block-level tokenization that produces the same ids as the `tokenizers` library, several times faster.

Byte-level BPE never merges across pre-tokenization boundaries, so each distinct word in a block is encoded once.
Letter-only words need no pre-tokenization and use the faster `tiktoken` BPE implementation with the tokenizer file's
own merges. Other tokenizer types offer no such guarantees, so they fall back to encoding whole texts.
"""

import json
import os
import re
import string
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spindlebook.llm.text_blocks import TextBlock, get_bytes_and_offsets

# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
PLAIN_WORD = r"\A[ \n]?\pL+\z"
LONGEST_PLAIN_WORD = 256
WORDS_PER_CALL = 4096
# Token suffixes that always end a sentence, and those that do so only when followed by whitespace.
SENTENCE_END_PATTERN = re.compile(r"[\n。！？]\Z")
SENTENCE_END_BEFORE_SPACE_PATTERN = re.compile(r"""[.!?]["')\]]*\Z""")


class TokenEncoder:
    """A tokenizer loaded on the driver and broadcast to the executors. Its file size bounds the broadcast size."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        bpe = _build_bpe_encoding(json.loads(tokenizer.to_str()))
        self._shared = spark.sparkContext.broadcast((tokenizer, bpe))
        added_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts_before, self._cuts_between = _build_safe_split_tables(added_tokens)

        tokens = tokenizer.decode_batch(
            [[token_id] for token_id in range(tokenizer.get_vocab_size())]
        )
        self._is_full_stop = np.array(
            [bool(SENTENCE_END_PATTERN.search(token)) for token in tokens]
        )
        self._is_stop = np.array(
            [bool(SENTENCE_END_BEFORE_SPACE_PATTERN.search(token)) for token in tokens]
        )
        self._opens_with_space = np.array([token[:1].isspace() for token in tokens])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. No special tokens are added."""
        tokenizer, bpe = self._shared.value
        if bpe is None:
            segments = block.cut(np.zeros(len(block.data), bool))
            encoded = _encode_texts(tokenizer, segments.distinct)
        else:
            segments = block.cut(self._word_starts(block))
            encoded = _encode_words(tokenizer, bpe, segments.distinct)
        data, offsets = get_bytes_and_offsets(encoded.take(segments.codes))
        return data[: offsets[-1]].view(np.uint32), offsets[segments.bounds] // 4

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens that end a sentence or line."""
        return self._is_full_stop[ids] | (
            self._is_stop[ids] & np.roll(self._opens_with_space[ids], -1)
        )

    def _word_starts(self, block: TextBlock) -> np.ndarray:
        next_bytes = np.roll(block.data, -1)
        next_bytes[block.bounds[block.bounds > 0] - 1] = 0
        byte_pairs = block.data.astype(np.uint16) << 8 | next_bytes
        return self._cuts_before[byte_pairs] | np.roll(
            self._cuts_between[byte_pairs], 1
        )


def _encode_words(
    tokenizer: Tokenizer, bpe: tiktoken.Encoding, words: pa.Array
) -> pa.Array:
    """Encode each word as a binary value of packed uint32 token ids."""
    is_short = pc.less_equal(pc.binary_length(words), LONGEST_PLAIN_WORD)
    is_plain = pc.and_(is_short, pc.match_substring_regex(words, PLAIN_WORD))
    ids = bpe.encode_to_numpy(
        "\0".join([*pc.if_else(is_plain, words, "").to_pylist(), ""])
    )
    ends = np.flatnonzero(ids == bpe.encode_single_token(b"\0"))
    buffers = [
        None,
        pa.py_buffer(4 * np.append(0, ends - np.arange(len(ends)))),
        pa.py_buffer(np.delete(ids, ends)),
    ]
    encoded = pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
    needs_fallback = pc.invert(is_plain)
    return pc.replace_with_mask(
        encoded, needs_fallback, _encode_texts(tokenizer, words.filter(needs_fallback))
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids = []
    for start in range(0, len(texts), WORDS_PER_CALL):
        batch = texts[start : start + WORDS_PER_CALL].to_pylist()
        ids += [
            array("I", enc.ids).tobytes()
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    return pa.array(ids, pa.large_binary())


def _build_bpe_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build a `tiktoken` encoding for NUL-separated words. Return None unless the tokenizer is plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    settings = [
        model["type"],
        config["normalizer"],
        *map(pre_tokenizer.get, ("type", "use_regex", "add_prefix_space")),
    ]
    has_extra_options = any(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    has_unsupported_tokens = any(
        token["rstrip"]
        or token["single_word"]
        or not re.fullmatch(r"[^\w\s]\S*", token["content"])
        for token in config["added_tokens"]
    )
    if (
        settings != ["BPE", None, "ByteLevel", True, False]
        or has_extra_options
        or has_unsupported_tokens
    ):
        return None

    # The vocabulary represents printable non-space bytes as themselves and remaps the rest to code points from 256 up.
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    # tiktoken uses a token's id as its merge rank, so ids must increase in merge order.
    if not char_to_byte.keys() <= vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return tiktoken.Encoding(
        "words", pat_str=r"[\n\x00]|[^\x00]+", mergeable_ranks=ranks, special_tokens={}
    )


def _build_safe_split_tables(
    added_tokens: list[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of whether splitting before or within each byte pair leaves the token ids unchanged.

    The byte-level pre-tokenizer already splits before the last whitespace character preceding a non-whitespace one,
    and where punctuation follows a letter or digit.
    """
    before, between = np.zeros((2, 256, 256), bool)
    before[list(b" \n")] = True
    before[:, [*WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]] = False
    between[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for pair in (pair for token in added_tokens for pair in pairwise(token)):
        between[pair] = False
    return before.ravel(), between.ravel()

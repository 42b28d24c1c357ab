"""Encode texts as token IDs using a ``tokenizers`` definition, with a per-word cache."""

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer

from lotledger.llm.workers import WordCache, split_words

_PLAIN_WORD_PATTERN = re.compile(rb"([A-Za-z]*)([.,]?)")
_PROBE_TEXT = b" It's 20  Words,\tor 3 4 .\r\n\n(of the) SAME\x0b\x0ckind. Unheardofish mcDonald, "


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[pa.BinaryArray], pa.BinaryArray]:
    """Return a function that encodes texts as token IDs, packed as little-endian uint32.

    A tokenizer that ignores case and whitespace encodes each word independently, so IDs are cached
    per word across tasks and plain words are passed directly to the model. Falls back to encoding
    full texts if per-word encoding gives different IDs for a probe text.
    """
    # Each task has one core, so the library's thread pool would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(text: bytes) -> bytes:
        (encoding,) = tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)

    punctuation_ids = {suffix: encode(suffix) for suffix in (b"", b".", b",")}

    def encode_words(words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            if match := _PLAIN_WORD_PATTERN.fullmatch(word):
                tokens = model.tokenize(match[1].lower().decode())
                yield _pack_ids([token.id for token in tokens]) + punctuation_ids[
                    match[2]
                ]
            else:
                yield encode(word)

    word_cache = WordCache(encode_words)

    def encode_by_word(texts: pa.BinaryArray) -> pa.BinaryArray:
        return word_cache(split_words(texts))

    def encode_full_texts(texts: pa.BinaryArray) -> pa.BinaryArray:
        return pa.array(map(encode, texts.to_pylist()), pa.binary())

    added_tokens = (
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_conflict = any(
        _PLAIN_WORD_PATTERN.fullmatch(token) or token.split() != [token]
        for token in added_tokens
    )
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if not has_conflict and encode_by_word(probe).equals(encode_full_texts(probe))
        else encode_full_texts
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

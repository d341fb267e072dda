"""Executor-side tokenization of full texts using a ``tokenizers`` definition file."""

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_TYPE = np.dtype("<u4")
_TEXT_BYTES_PER_BATCH = 2**22
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 2**21
_SEPARATOR = "~"
# Covers every ASCII whitespace character, placed between character classes that tokenizers handle differently.
_PROBE_TEXT = (
    " One two,  three's\tfour.\n\n5 67 ́é\x0bΟΔΟΣ \x0c's ... <|x|>\r\n中文 e.g. end! "
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Tokenizer wrapper whose output matches encoding the full text without adding special tokens.

    Many tokenizers discard whitespace and never merge across it or between a letter and trailing punctuation. For
    these, each distinct word is encoded once and stored in ``cache``, which is bounded and can be shared by encoders
    with the same tokenizer definition. This is many times faster and keeps memory use low regardless of text length.
    """

    def __init__(self, tokenizer_json: str, cache: dict[str, pa.Array] | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = {} if cache is None else cache
        self._divider_ids = self._ids(_SEPARATOR)
        self._by_word = (
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0].as_py()
            == self._ids(_PROBE_TEXT).tobytes()
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text in input order. Texts must be non-null."""
        if not self._by_word:
            yield from (self._ids(text.as_py()) for text in texts)
            return
        batch_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_PER_BATCH
        )
        starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(texts)]):
            yield from (
                np.frombuffer(ids, TOKEN_TYPE)
                for ids in self._encode_by_word(texts[start:stop]).to_pylist()
            )
            # Otherwise Arrow retains its peak allocation for the lifetime of the worker, including later jobs.
            pa.default_memory_pool().release_unused()

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            return _encode_by_distinct_word(
                pc.replace_substring_regex(words, "([A-Za-z])([.,])$", r"\1 \2"),
                self._recall,
            )

        return _encode_by_distinct_word(texts, split_punctuation_and_encode)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Encode distinct words through the cache, whose two Arrow arrays use a fifth of the memory of a dict."""
        cache = self._remembered
        if not cache or len(cache["words"]) > _WORD_CACHE_SIZE:
            cache.update(words=pa.array([], pa.string()), ids=pa.array([], pa.binary()))
        input_indices = pc.index_in(cache["words"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(cache["words"]) + np.arange(len(misses))
        batches = (
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = [
            pa.array(
                self._encode_words(batch.to_numpy(zero_copy_only=False)), pa.binary()
            )
            for batch in batches
        ]
        all_words = pa.concat_arrays([cache["words"], misses])
        all_ids = pa.concat_arrays([cache["ids"], *encoded])
        cache.update(words=all_words, ids=all_ids)
        return all_ids.take(cache_indices)

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Encode separator-delimited words in one tokenizer call to reduce overhead.

        Fall back to one call per word unless the separator is a single token that appears exactly once per word.
        """
        ids = self._ids("".join([f"{word} {_SEPARATOR} " for word in words]))
        ends = np.flatnonzero(np.isin(ids, self._divider_ids)).tolist()
        if len(ends) != len(words) or len(self._divider_ids) != 1:
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        itemsize = TOKEN_TYPE.itemsize
        return [
            data[(prev_end + 1) * itemsize : end * itemsize]
            for prev_end, end in zip([-1, *ends], ends)
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_TYPE,
        )


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``encode`` to the distinct words, then concatenate the encoded bytes for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    encoded = encode(dict_array.dictionary).take(dict_array.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, encoded), b"")

"""Batch encoding of texts to token ids within a task, using a ``tokenizers`` JSON file."""

import os
from array import array
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import filterfalse, islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from townvoice.llm import arrays
from townvoice.llm.words import Words

ID_TYPE = np.dtype("<u4")
MEMO_WORDS = 600_000
LONGEST_MEMO_WORD = 40

_TEXTS_PER_CALL = 256
_PROBE_TEXT = " Words,  in\tany\n\nspacing.or.none... it's,'s 4.2,\r\n"


def _split_at_punctuation(words: Words) -> Words:
    """Split words before each comma or period that follows an ASCII letter."""
    data = words.data
    punct_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    prev_bytes = data[punct_offsets - 1] | 0x20
    splits = punct_offsets[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
    boundaries = words.starts, words.ends
    starts, ends = (
        np.sort(np.append(offsets, splits), kind="stable") for offsets in boundaries
    )
    return replace(words, starts=starts, ends=ends)


@dataclass
class TextTokenizer:
    """A tokenizer that is serialized with its JSON `definition`, so executors need no local file.

    `by_word` is for tokenizers that discard whitespace and always split on it, and between a letter
    and a following comma or period. Each Python worker then tokenizes a word once and caches up to
    `MEMO_WORDS` words, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    by_word: bool = False
    _memo: dict[str, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "TextTokenizer":
        """Load a tokenizer, raising `ValueError` if `by_word` changes the ids of a probe text."""
        definition = Path(path).read_text(encoding="utf-8")
        probe_ids = (
            cls(definition, mode).token_ids(pa.array([_PROBE_TEXT]))[0]
            for mode in (True, False)
        )
        if by_word and not np.array_equal(*probe_ids):
            raise ValueError(f"{path} can't be applied word by word")
        return cls(definition, by_word)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offsets."""
        if not self.by_word:
            encoded = pa.array(
                self._encode(texts.fill_null("").to_pylist()), pa.large_binary()
            )
            data, offsets = arrays.from_binary_array(encoded)
            return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        words = _split_at_punctuation(Words.of(texts))
        dict_array = words.spellings().dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        data, offsets = arrays.from_binary_array(
            self._recall(distinct.tolist()).take(dict_array.indices)
        )
        return data.view(ID_TYPE), offsets[words.bounds] // ID_TYPE.itemsize

    @cached_property
    def _model(self):
        from tokenizers import Tokenizer

        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_str(self.definition)
        model.no_truncation()
        model.no_padding()
        return model

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._model.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]

    def _recall(self, words: list[str]) -> pa.Array:
        if len(self._memo) > MEMO_WORDS:
            # Evict the newest entries, since words seen first tend to be the most frequent.
            self._memo = dict(islice(self._memo.items(), MEMO_WORDS * 3 // 4))
        cache_misses = list(filterfalse(self._memo.__contains__, words))
        self._memo.update(zip(cache_misses, self._encode(cache_misses), strict=True))
        encoded = pa.array(list(map(self._memo.get, words)), pa.large_binary())
        for word in cache_misses:
            if len(word) > LONGEST_MEMO_WORD:
                del self._memo[word]
        return encoded

"""Encode texts as token ids on the executors, using a `tokenizers` vocabulary file."""

import re
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

# Each worker caches two generations of words, each of this size, using about 130 MB.
_MAX_REMEMBERED_WORDS = 500_000
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 512

_AFTER_LETTER = {
    b" .": re.compile(rb"\.(?<=[a-z]\.)"),
    b" ,": re.compile(rb",(?<=[a-z],)"),
}
# UTF-8 lead bytes of combining accents, some of which compose with only one case of a letter.
_ACCENT_BYTES = (b"\xcc", b"\xcd")


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer definition, so executors do not need the tokenizer file.

    Ids are packed as little-endian unsigned integers of `id_bytes` bytes. Set `ignores_spacing`
    only if a text's ids equal the concatenated ids of its words, as with tokenizers that drop
    whitespace and mark word ends. Each word is then encoded once and cached, which is much faster.
    """

    definition: str
    id_bytes: int
    end_id: int
    ignores_spacing: bool

    @classmethod
    def load(
        cls, path: str, end_id: int, ignores_spacing: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer JSON file. `end_id` is appended to every encoded text."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, 2 if max_id < 2**16 else 4, end_id, ignores_spacing)

    @property
    def id_type(self) -> str:
        return f"<u{self.id_bytes}"

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's packed ids, untruncated, adding no special token except `end_id`."""
        encoder = _get_encoder(self)
        end_bytes = self.end_id.to_bytes(self.id_bytes, "little")
        encoded = (
            encoder.by_words(texts)
            if self.ignores_spacing
            else map(encoder.whole, texts)
        )
        return [ids + end_bytes for ids in encoded]


class _LetterRunFastPath:
    """A fast path for lowercasing tokenizers that treat each letter run as one suffix-marked word.

    Their regexes cost more than their BPE merges, and words of ASCII letters need only the merges.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._merges = Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = WhitespaceSplit()
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._delicate = [
            *_ACCENT_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        ]

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not (suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
            return False
        if any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        letters = string.ascii_letters
        probe = tokenizer.normalizer.normalize_str(f"{letters}.{letters},")
        pre_tokens = [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        ]
        return pre_tokens == [letters.lower(), ".", letters.lower(), ","]

    def simplify(self, text: bytes) -> bytes:
        """Lowercase and split off periods and commas, giving fewer distinct words but equal ids."""
        normalized = text.lower()
        if any(map(normalized.__contains__, self._delicate)):
            return text
        for replacement, pattern in _AFTER_LETTER.items():
            normalized = pattern.sub(replacement, normalized)
        return normalized

    def cut(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of ASCII letters, returning a flat id array and word boundary offsets."""
        ids = np.array(
            self._merges.encode_batch_fast([b" ".join(words).lower().decode()])[0].ids
        )
        return ids, np.r_[0, np.flatnonzero(self._ends_word[ids]) + 1]


class _Encoder:
    """A loaded tokenizer with a two-generation cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._id_type = np.dtype(vocabulary.id_type)
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._runs = (
            _LetterRunFastPath(self._tokenizer)
            if _LetterRunFastPath.suits(self._tokenizer)
            else None
        )
        if vocabulary.ignores_spacing:
            # Register space as a special token so that it delimits each word's ids.
            self._tokenizer.add_special_tokens([" "])
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._recent_bytes = 0

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        [encoded] = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return np.array(encoded.ids, self._id_type)

    def whole(self, text: bytes) -> bytes:
        return self._ids(text).tobytes()

    def by_words(self, texts: list[bytes]) -> list[bytes]:
        if self._runs:
            texts = list(map(self._runs.simplify, texts))
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._recall(distinct_words), pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _recall(self, words: list[bytes]) -> list[bytes]:
        """Return the ids of distinct words, encoding cache misses.

        All requested words end up in the recent cache generation.
        """
        if (
            len(self._recent) > _MAX_REMEMBERED_WORDS
            or self._recent_bytes > _MAX_CACHE_BYTES
        ):
            self._older, self._recent, self._recent_bytes = self._recent, {}, 0
        cached_ids = list(map(self._recent.get, words))
        misses = [
            word for word, ids in zip(words, cached_ids, strict=True) if ids is None
        ]
        new_entries = dict(zip(misses, map(self._older.get, misses), strict=True))
        uncached_words = sorted(
            (word for word, ids in new_entries.items() if ids is None),
            key=bytes.isalpha,
        )
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            batch = uncached_words[start : start + _WORDS_PER_CALL]
            new_entries.update(zip(batch, self._encode_each(batch), strict=True))
        self._recent.update(new_entries)
        self._recent_bytes += sum(map(len, misses))
        new_ids = iter(new_entries.values())
        return [next(new_ids) if ids is None else ids for ids in cached_ids]

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        use_fast_path = self._runs and b"".join(words).isalpha() and all(words)
        ids, offsets = (
            self._runs.cut(words) if use_fast_path else self._cut_at_spaces(words)
        )
        packed, offsets = (
            ids.astype(self._id_type).tobytes(),
            offsets * self._id_type.itemsize,
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def _cut_at_spaces(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode arbitrary words, returning a flat id array and word boundary offsets."""
        ids = self._ids(b" ".join([b"", *words, b""]))
        space_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(" "))
        return np.delete(ids, space_indices), space_indices - np.arange(
            len(space_indices)
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    """Return the worker process's cached encoder, which is reused across tasks."""
    return _Encoder(vocabulary)

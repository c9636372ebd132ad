"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from terrace.llm.words import WordSplitter, lengths_to_offsets

# When a worker's word cache exceeds this size, the newer half (typically rarer words) is evicted.
CACHE_BYTES = 20 << 20
CACHE_CHUNKS = 64
CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.list_(pa.uint32())})

# A whitespace-sensitive tokenizer produces different ids when this text is encoded word by word.
WHITESPACE_PROBE = " One  two,\tthree's\n\n4 5\r\n(six)\x0bof the\x0c? "

# Latin, Greek and Cyrillic letters, and the punctuation that commonly follows a word.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x180), *range(0x386, 0x460)])))
PUNCTUATION = '!"#$%&)*,.:;?'


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A tokenizer that drops whitespace encodes each word independently. In that case only distinct
    words are tokenized, which is many times faster. With `plain_specials`, special tokens in the
    input are treated as ordinary text, so a text cannot inject an end-of-document token.
    """

    def __init__(self, definition: str, plain_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self.by_word = _drops_whitespace(self._tokenizer)
        self._words = _WordIdCache(self._tokenizer) if self.by_word else None

    @property
    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with `end_id` after each text, and the id count per text."""
        if self.by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = _unpack(
                [
                    _encode_packed(self._tokenizer, text or "")
                    for text in texts.to_pylist()
                ]
            )
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordSplitter()(texts)
        encoded = self._words.look_up(words.vocabulary).take(words.codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)


class _WordIdCache:
    """A cache of token ids per word, populated on first lookup.

    Entries are stored in Arrow columns, which use far less memory than Python objects.

    The tokenizer spends most of its time on normalization and pre-tokenization. If it maps a run
    of `LETTERS` and a run of `PUNCTUATION` to one pre-token each, character by character, then
    words of that form skip both steps and are passed directly to its model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known = CACHE_SCHEMA.empty_table()
        self._images = _build_normalization_map(tokenizer)
        letters, punctuation = (
            re.escape(_filter_mapped_characters(chars, self._images))
            for chars in (LETTERS, PUNCTUATION)
        )
        self._simple = (
            re.compile(f"([{letters}]+)([{punctuation}]*)") if self._images else None
        )

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. `words` must be distinct."""
        positions = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(words.take(miss_indices))]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _learn(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = _unpack(
            list(map(self._encode, words.to_numpy(zero_copy_only=False)))
        )
        encoded = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        cache = self._known
        while cache.nbytes > CACHE_BYTES:
            cache = cache.slice(0, len(cache) // 2)
        cache = pa.concat_tables(
            [cache, pa.table([words, encoded], schema=CACHE_SCHEMA)]
        )
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > CACHE_CHUNKS else cache
        )
        return encoded

    def _encode(self, word: str) -> bytes:
        match = self._simple and self._simple.fullmatch(word)
        if not match:
            return _encode_packed(self._tokenizer, word)
        token_lists = [
            self._model.tokenize(run.translate(self._images))
            for run in match.groups()
            if run
        ]
        return array(
            "I", [token.id for tokens in token_lists for token in tokens]
        ).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(definition: str, plain_specials: bool = False) -> Encoder:
    """Return a per-process encoder, so later tasks on the same worker reuse its word cache."""
    return Encoder(definition, plain_specials)


def _encode_packed(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(packed), np.uint32)
    return (
        ids,
        lengths_to_offsets(np.fromiter(map(len, packed), np.int64)) // ids.itemsize,
    )


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    encoded_by_word = b"".join(
        _encode_packed(tokenizer, word) for word in WHITESPACE_PROBE.split()
    )
    all_single_words = all(
        token.split() == [token] for token in _get_added_tokens(tokenizer)
    )
    return all_single_words and encoded_by_word == _encode_packed(
        tokenizer, WHITESPACE_PROBE
    )


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters and punctuation to their normalized forms, or return {} if context-dependent."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    characters = set(LETTERS + PUNCTUATION)
    if not tokenizer.pre_tokenizer or any(
        map(characters.issuperset, _get_added_tokens(tokenizer))
    ):
        return {}
    char_map = {
        ord(char): pre_tokens[0]
        for char in characters
        if len(pre_tokens := pre_tokenize(char)) == 1
    }
    runs = [
        2 * _filter_mapped_characters(chars, char_map)
        for chars in (LETTERS, PUNCTUATION)
    ]
    return (
        char_map
        if pre_tokenize("".join(runs)) == [run.translate(char_map) for run in runs]
        else {}
    )


def _filter_mapped_characters(characters: str, char_map: dict[int, str]) -> str:
    return "".join(character for character in characters if ord(character) in char_map)

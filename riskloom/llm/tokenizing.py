"""Token ids for blocks of texts, from a ``tokenizers`` file, without tokenizing the same word again and again."""

import os
import re
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm import blocks

# The words seen so far are forgotten when they and their ids take more than this.
MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 4096
_ONLY_LETTERS = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+$"
# How byte-level models spell bytes: visible Latin-1 characters as themselves, and the rest in turn from U+0100 on.
_VISIBLE = np.array([chr(byte).isprintable() and byte != 0x20 for byte in range(256)])
_BYTE_CHARACTERS = np.where(
    _VISIBLE, np.arange(256), 0xFF + np.cumsum(~_VISIBLE)
).astype("<u2")


def _build_word_boundary_table() -> np.ndarray:
    """The pairs of bytes between which the byte-level split pattern always breaks, whatever surrounds them."""
    letters = list(ascii_letters.encode())
    breaks = np.zeros((256, 256), bool)
    breaks[ord("!") : ord("~") + 1, list(b" \n")] = True
    breaks[np.ix_(letters, list(b",.;:!?"))] = True
    return breaks


class BlockTokenizer:
    """Gives the ids that the tokenizer gives for whole texts, without added special tokens.

    With a byte-level tokenizer, texts are cut where it would cut them anyway, and only new words are passed to it.
    Any other kind is given whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets between which each text's ids lie."""
        data, offsets = blocks.to_byte_buffer(texts)
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = self._breaks.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cuts[offsets] = True
        cuts = np.flatnonzero(cuts)
        words = blocks.split_bytes(data, cuts).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(cuts, offsets)
        ].astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the tokenizer shouldn't start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_as_usual(self) -> bool:
        """Whether texts meet the standard byte-level pattern unchanged, and no added token could pass for a word."""
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word for token in added
            )
            and not any(
                token.content == " " or re.match(_ONLY_LETTERS, token.content)
                for token in added
            )
        )

    @cached_property
    def _breaks(self) -> np.ndarray:
        breaks = _build_word_boundary_table() & self._splits_as_usual
        for token in self._tokenizer.get_added_tokens_decoder().values():
            content = list(token.content.encode())
            breaks[content[:-1], content[1:]] = False
        return breaks

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Looked up in this direction, only the block's words need a hash table.
        recurring = pc.index_in(self._words, words)
        places = np.full(len(words), -1)
        places[recurring.drop_null().to_numpy()] = np.flatnonzero(recurring.is_valid())
        new = np.flatnonzero(places < 0)
        simple = np.asarray(
            pc.match_substring_regex(words.take(new).view(pa.string()), _ONLY_LETTERS)
        )
        simple = simple & self._splits_as_usual
        for chosen, tokenize in (
            (new[simple], self._merge_letters),
            (new[~simple], self._tokenize),
        ):
            places[chosen] = np.arange(len(chosen)) + len(self._words)
            added = words.take(chosen)
            found = [
                tokenize(added.slice(start, _WORDS_PER_CALL))
                for start in range(0, len(added), _WORDS_PER_CALL)
            ]
            self._words, self._ids = pa.concat_arrays(
                [self._words, added]
            ), pa.concat_arrays([self._ids, *found])
        return self._ids.take(places)

    def _tokenize(self, words: pa.BinaryArray) -> pa.ListArray:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return _to_list_array(
            found.ids
            for found in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _merge_letters(self, words: pa.BinaryArray) -> pa.ListArray:
        """The pattern leaves a run of letters whole, so it goes straight to the model, which is three times as fast."""
        data, offsets = blocks.to_byte_buffer(words)
        spelt = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        model = self._tokenizer.model
        spans = pairwise(offsets.tolist())
        return _to_list_array(
            [token.id for token in model.tokenize(spelt[start:stop])]
            for start, stop in spans
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


@lru_cache(maxsize=1)
def tokenizer_for(job: str, definition: str) -> BlockTokenizer:
    """The tokenizer that all tasks of a job share in one worker process, so that each knows the others' words."""
    return BlockTokenizer(definition)


def _to_list_array(lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = [], [0]
    for more in lists:
        ids += more
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))

"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lotwise.llm.arrays import sizes_to_offsets
from lotwise.llm.tasks import iter_text_slices

_SAMPLE_TEXT = "A Word,  another word.\nIt's 42! Déjà vu?!"
# ASCII and Latin-1 letters, whose normalization does not depend on the surrounding characters.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[[:punct:]]*$"
_WORDS_PER_CALL = 500
# Words are deduplicated per slice, so larger slices mean fewer words are encoded repeatedly.
_VOCABULARY_BYTES = 40 << 20


@dataclass(frozen=True)
class Encoder:
    """A serialized tokenizer and its end-of-document token ID.

    With ``by_word``, each distinct word in a batch is encoded once, which is several times faster.
    This is only correct for tokenizers that lowercase, drop whitespace, and never merge across
    whitespace or from a letter into punctuation. ``from_file`` validates this on a sample text.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls,
        filename: str,
        end_id: int,
        by_word: bool = False,
        directory: str | None = None,
    ) -> "Encoder":
        """Load a tokenizer from ``directory`` or ``$TOKENIZER_DIR``. Executors need no local copy."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        encoder = cls(path.read_text(encoding="utf-8"), end_id, by_word)
        if by_word:
            encoder_copy = replace(encoder)
            sample = pa.array([_SAMPLE_TEXT])
            if not np.array_equal(
                next(encoder_copy._by_word(sample))[0],
                next(encoder_copy._by_text(sample))[0],
            ):
                raise ValueError(f"{filename} cannot be applied word by word.")
        return encoder

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token IDs and per-text offsets for each slice of ``texts``."""
        encode = self._by_word if self.by_word else self._by_text
        for text_slice in iter_text_slices(texts, _VOCABULARY_BYTES):
            for ids, bounds in encode(texts[text_slice].fill_null("")):
                yield np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(
                    len(bounds)
                )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_text(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text_slice in iter_text_slices(texts):
            encode = self._tokenizer.encode
            ids_per_text = [
                encode(text, add_special_tokens=False).ids
                for text in _decode_texts(texts[text_slice])
            ]
            yield np.fromiter(chain(*ids_per_text), "<u4"), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )

    def _by_word(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_lists = pc.ascii_split_whitespace(texts)
        text_bounds = word_lists.offsets.to_numpy()
        words = word_lists.values.dictionary_encode()
        del word_lists
        ids_per_word = self._encode_spellings(words.dictionary)
        for text_slice in iter_text_slices(texts):
            bounds = text_bounds[text_slice.start : text_slice.stop + 1]
            ids = ids_per_word.take(words.indices[bounds[0] : bounds[-1]])
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[bounds - bounds[0]]

    def _encode_spellings(self, words: pa.Array) -> pa.LargeListArray:
        """Like ``_encode_words``, but encode shared stems (as in "Word," and "word.") only once."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, words, "")
        stems = pc.utf8_lower(
            pc.ascii_rtrim(plain_words, punctuation)
        ).dictionary_encode()
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(plain_words, _LETTERS), words
        ).dictionary_encode()
        encoded_parts = [
            self._encode_stems(stems.dictionary),
            self._encode_words(remainders.dictionary),
        ]
        part_indices = np.column_stack(
            (stems.indices, remainders.indices.to_numpy() + len(stems.dictionary))
        )
        interleaved = pa.concat_arrays(encoded_parts).take(part_indices.ravel())
        return pa.LargeListArray.from_arrays(
            interleaved.offsets[::2], interleaved.values
        )

    def _encode_stems(self, stems: pa.Array) -> pa.LargeListArray:
        """Encode stems of lowercase ``_LETTERS``, which need no normalization or splitting.

        Stems are mapped to the tokenizer's alphabet and passed directly to its model, which takes
        less than half the time of the full pipeline.
        """
        pre_tokenizer = self._tokenizer.pre_tokenizer
        tokenize = self._tokenizer.model.tokenize
        translation_table = {
            ord(c): pre_tokenizer.pre_tokenize_str(c)[0][0]
            for c in _LETTERS
            if pre_tokenizer
        }
        ids, bounds = array("I"), array("q", [0])
        for stem in _decode_texts(stems):
            for token in tokenize(
                stem if stem.isascii() else stem.translate(translation_table)
            ):
                ids.append(token.id)
            bounds.append(len(ids))
        return pa.LargeListArray.from_arrays(np.asarray(bounds), np.asarray(ids))

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each word, batching many words into each tokenizer call."""
        ids = [np.empty(0, "<u4")]
        token_counts = [np.empty(0, np.int64)]
        for batch in batched(_decode_texts(words), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[
                ::2
            ]
            word_starts = sizes_to_offsets(np.fromiter(map(len, batch), np.int64) + 1)
            ids.append(np.array(encoding.ids, "<u4"))
            token_counts.append(np.diff(np.searchsorted(token_starts, word_starts)))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.concatenate(token_counts)), np.concatenate(ids)
        )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a Python string, using the replacement character for invalid UTF-8."""
    for text_slice in iter_text_slices(texts):
        for raw in texts[text_slice].cast(pa.binary()).to_numpy(zero_copy_only=False):
            yield raw.decode(errors="replace")

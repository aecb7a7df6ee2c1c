"""Tokenize documents using a vocabulary file from the `tokenizers` library.

Most words in a corpus are repeats, so texts are split at boundaries that no token spans. Each
distinct fragment is encoded once and cached, and the token ids are reassembled with array lookups.
"""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from operator import itemgetter
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, processors

from cellcast.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Tables store each row's token ids as one binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_MAX_REMEMBERED_BYTES = 8 << 20
_FRAGMENTS_PER_CALL = 256

# UTF-8 lead bytes of all characters that may be treated as whitespace.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_TERMINATOR = np.isin(range(256), list(b"\n!,.:;?"))
_IS_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))

# If splitting this text changes its token ids, splitting is disabled for that tokenizer.
_PROBE_TEXT = (
    "It's one, two.\n\nNew  York:\t 12 345 a.b,c!? é ́x  y ΟΔΟΣ. 東京 of the "
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, sent to each task, and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, file_name: str, end_id: int, directory: str | None = None) -> Self:
        """Load a vocabulary file from `directory`, which defaults to $TOKENIZER_DIR."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id)


class DocumentEncoder:
    """Tokenizes the texts of one task, using a bounded cache of encoded fragments."""

    def __init__(self, vocabulary: Vocabulary):
        _release_freed_memory()
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = processors.Sequence([])
        self._end_id = vocabulary.end_id
        self._known = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_solid = ~np.isin(
            range(256),
            [*_WHITESPACE_LEAD_BYTES, *(t.encode()[0] for t in added_tokens)],
        )
        self._may_cut = True
        probe = _PROBE_TEXT + "  ".join([*added_tokens, _PROBE_TEXT])
        self._may_cut = self._encode(pa.array([probe]))[0][
            :-1
        ].tolist() == self._plain_ids(probe)
        self._keep_most_used(0)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, flattened token ids, row offsets) for each batch of texts.

        The tokenizer adds no special tokens. `end_id` is appended to every text, even an empty one.
        """
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            if self._known.nbytes > _MAX_REMEMBERED_BYTES:
                self._keep_most_used(len(self._known) * 3 // 4)
            yield rows, *self._encode(texts[rows])
            _release_freed_memory()

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        cache_indices = self._look_up(to_binary_array(data, boundaries))
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        ids = np.insert(
            self._ids[concat_ranges(starts, lengths)], offsets[1:], self._end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, before a word's leading space, and before its terminator."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[self._is_solid[data[spaces + 1]]]] = True
            word_ends = np.flatnonzero(_IS_WORD_TERMINATOR[data[1:]])
            is_boundary[word_ends[_IS_LETTER[data[word_ends]]] + 1] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, fragments: pa.Array) -> np.ndarray:
        """Return each fragment's cache index, encoding and caching any misses."""
        dict_encoded = pc.dictionary_encode(fragments)
        # Build the hash table on this batch and probe it with the cache to keep the table small.
        dict_indices = pc.index_in(self._known, dict_encoded.dictionary)
        hits = pc.indices_nonzero(dict_indices.is_valid()).to_numpy()
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = hits
        self._uses[hits] += 1
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._remember(dict_encoded.dictionary.take(misses))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _remember(self, fragments: pa.Array) -> None:
        ids, lengths = self._encode_fragments(fragments)
        self._known = pa.concat_arrays([self._known, fragments])
        self._uses = np.pad(self._uses, (0, len(fragments)))
        self._ids = np.concatenate([self._ids, ids])
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + np.cumsum(lengths)]
        )

    def _encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and lengths, batching fragments that join at valid split points."""
        data, offsets = flatten_bytes(fragments)
        candidates = np.flatnonzero((np.diff(offsets) > 1) & self._may_cut)
        first = offsets[candidates]
        last = offsets[candidates + 1] - 1
        batchable_groups = (
            candidates[(data[first] == ord(" ")) & self._is_solid[data[first + 1]]],
            candidates[_IS_WORD_TERMINATOR[data[first]] & _IS_LETTER[data[last]]],
        )
        unbatched = np.delete(
            np.arange(len(fragments)), np.concatenate(batchable_groups)
        )
        texts = fragments.cast(pa.string()).to_numpy(zero_copy_only=False)

        ids = [self._plain_ids(text) for text in texts[unbatched]]
        fragment_indices = [np.repeat(unbatched, np.fromiter(map(len, ids), np.int64))]
        batches = (
            np.array_split(group, len(group) // _FRAGMENTS_PER_CALL + 1)
            for group in batchable_groups
        )
        for batch in chain.from_iterable(batches):
            batch_texts = texts[batch].tolist()
            encoding = self._tokenizer.encode(
                "".join(batch_texts), add_special_tokens=False
            )
            fragment_ends = np.cumsum(list(map(len, batch_texts)))
            ids.append(encoding.ids)
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            fragment_indices.append(
                batch[np.searchsorted(fragment_ends, token_starts, "right")]
            )
        fragment_indices = np.concatenate(fragment_indices)
        flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE, len(fragment_indices))
        return flat_ids[np.argsort(fragment_indices, kind="stable")], np.bincount(
            fragment_indices, minlength=len(texts)
        )

    def _plain_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _keep_most_used(self, count: int) -> None:
        top_indices = np.argsort(-self._uses, kind="stable")[:count]
        lengths = np.diff(self._offsets)[top_indices]
        self._known, self._uses = self._known.take(top_indices), self._uses[top_indices]
        self._ids = self._ids[concat_ranges(self._offsets[top_indices], lengths)]
        self._offsets = lengths_to_offsets(lengths)


def _release_freed_memory() -> None:
    """Return unused memory to the OS, since Arrow's and NumPy's allocators cannot reuse each other's."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

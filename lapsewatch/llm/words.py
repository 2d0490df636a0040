"""Vectorized word tokenization and hashing in NumPy, without creating a Python object per word."""

from collections.abc import Sequence

import numpy as np

from lapsewatch.llm.kernels import mix64, sliding_reduce

# Words are read in limbs of this many bytes, each an unsigned 64-bit integer.
LIMB_BYTES = 8


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into one flat sequence of words.

    ``starts`` and ``ends`` are byte offsets into the space-joined texts. ``text_of`` maps each word
    to its text index, and ``firsts`` maps each text to the index of its first word.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._data = b" ".join([*texts, b" " * LIMB_BYTES])
        codes = np.frombuffer(self._data, np.uint8)
        in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.firsts = bounds[:-1]
        self.text_of = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))

    def quote(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``, joined by single spaces."""
        return b" ".join(self._data[self.starts[start] : self.ends[end - 1]].split())

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that lies within a single text."""
        end_text_ids = self.text_of[size - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_ids)] == end_text_ids)

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash every sliding window of ``size`` words, including those crossing text boundaries."""
        return sliding_reduce(self._hashes(), size, lambda a, b: mix64(3 * a + b)).view(
            np.int64
        )

    def _hashes(self) -> np.ndarray:
        """Hash each word by summing its limbs, each mixed with its offset from the word's end."""
        lengths = self.ends - self.starts
        n_limbs = (lengths + LIMB_BYTES - 1) // LIMB_BYTES
        limb_offsets = np.cumsum(n_limbs) - n_limbs
        bytes_to_end = np.repeat(lengths + LIMB_BYTES * limb_offsets, n_limbs)
        bytes_to_end -= np.arange(0, LIMB_BYTES * len(bytes_to_end), LIMB_BYTES)

        uint64_view = np.ndarray(
            len(self._data) - LIMB_BYTES + 1, "<u8", self._data, strides=(1,)
        )
        limbs = uint64_view[np.repeat(self.ends, n_limbs) - bytes_to_end]
        # The last limb can extend past the end of the word, so shift out the extra bytes.
        limbs <<= 8 * np.maximum(LIMB_BYTES - bytes_to_end, 0).view(np.uint64)
        return np.add.reduceat(
            mix64(limbs ^ mix64(bytes_to_end.view(np.uint64))), limb_offsets
        )

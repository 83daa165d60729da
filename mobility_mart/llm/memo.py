"""Memoize per-word results in bounded memory, since most words recur."""

from collections.abc import Callable, Iterable
from typing import AnyStr, Generic, TypeVar

T = TypeVar("T")

_MAX_CACHED_CHARS = 4_000_000


class WordCache(Generic[AnyStr, T]):
    """A cache of results keyed by word, cleared once the cached words exceed a few megabytes."""

    def __init__(self):
        self._results: dict[AnyStr, T] = {}
        self._characters = 0

    def covering(
        self,
        words: Iterable[AnyStr],
        compute_batch: Callable[[list[AnyStr]], Iterable[T]],
    ) -> Callable[[AnyStr], T]:
        """Return a lookup function for all ``words``, computing any cache misses in one batch."""
        if self._characters > _MAX_CACHED_CHARS:
            self._results, self._characters = {}, 0
        if misses := list(set(words).difference(self._results)):
            self._results.update(zip(misses, compute_batch(misses), strict=True))
            self._characters += sum(map(len, misses))
        return self._results.__getitem__

"""A generalized suffix automaton over the words of multiple passages (Blumer et al., 1985).

It accepts exactly the word sequences that occur in some passage, with fewer than two states per
word. Each state also stores the first document in which its sequences occur.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT, _NO_STATE = 0, -1


class SuffixAutomaton:
    """A suffix automaton built from `(doc_id, words)` pairs sorted by ascending `doc_id`."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        self._next: list[dict] = [{}]
        self._suffix = [_NO_STATE]
        self._length = [0]
        self._first_doc = [None]
        interned_words: dict = {}
        for doc_id, words in passages:
            state = _ROOT
            for word in words:
                state = self._extend(
                    state, interned_words.setdefault(word, word), doc_id
                )

    def _new_state(
        self, transitions: dict, suffix_link: int, length: int, first_doc: int
    ) -> int:
        self._next.append(transitions)
        self._suffix.append(suffix_link)
        self._length.append(length)
        self._first_doc.append(first_doc)
        return len(self._next) - 1

    def _extend(self, last: int, word: Hashable, doc_id: int) -> int:
        """Append `word` to the passage ending at state `last` and return the resulting state."""
        if word in self._next[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state({}, _ROOT, self._length[last] + 1, doc_id)
        while last != _NO_STATE and word not in self._next[last]:
            self._next[last][word] = new_state
            last = self._suffix[last]
        if last != _NO_STATE:
            self._suffix[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Follow the transition on `word`, cloning the target if it also holds longer sequences."""
        target = self._next[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._new_state(
            self._next[target].copy(),
            self._suffix[target],
            length,
            self._first_doc[target],
        )
        self._suffix[target] = clone
        while state != _NO_STATE and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._suffix[state]
        return clone

    def matching_statistics(
        self, words: Iterable[Hashable], doc_id: int
    ) -> Iterator[int]:
        """Yield the longest match length ending at each word, among documents before `doc_id`."""
        transitions = self._next
        suffix_links = self._suffix
        first_doc = self._first_doc
        state = match_length = _ROOT
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_doc[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if state == _ROOT:
                    break
                state = suffix_links[state]
                match_length = self._length[state]
            yield match_length

    def shared_spans(
        self, words: Iterable[Hashable], doc_id: int, min_words: int
    ) -> list[list]:
        """Return the maximal `[start, end)` spans covered by matches of at least `min_words`."""
        spans = []
        for end, match_length in enumerate(
            self.matching_statistics(words, doc_id), start=1
        ):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans

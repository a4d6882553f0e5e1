"""Linear-time byte-pair encoding of a word, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's concatenated text encodes to the same two tokens (Berglund and van der
Merwe 2023). The encoder tries the longest token at each position, falls back to shorter ones until
one is compatible with the previous token, and backtracks if none is. Only one valid sequence
reaches any position, so no position is tried twice.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import starmap

import ahocorasick

_NONE = -1
_MAX_CACHED_PAIRS = 1 << 19


@dataclass(frozen=True)
class BacktrackingEncoder:
    """BPE encoder with lookup tables by token id and an automaton of reversed reachable tokens.

    A full compatibility table would have billions of entries, and real text needs few of them, so
    `compatible` is a lazily populated cache.
    """

    automaton: ahocorasick.Automaton
    length: list[int]
    longest_prefix: list[int]
    made_by: list[int]
    merges: list[tuple[int, int]]
    ranks: dict[tuple[int, int], int]
    compatible: dict[int, bool] = field(default_factory=dict)

    @classmethod
    def of(
        cls, token_texts: Mapping[int, str], merges: Sequence[tuple[int, int, int]]
    ) -> "BacktrackingEncoder":
        """Build an encoder from each id's base symbols and (left, right, merged) id triples."""
        vocab_size = max(token_texts) + 1
        length = [len(token_texts.get(token, "")) for token in range(vocab_size)]
        pairs = [(left, right) for left, right, _ in merges]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        ranks = {pair: rank for rank, pair in enumerate(pairs)}
        encoder = cls(
            automaton, length, [_NONE] * vocab_size, [_NONE] * vocab_size, pairs, ranks
        )

        reachable = {
            text: token for token, text in token_texts.items() if len(text) == 1
        }
        for rank, (left, right, token) in enumerate(merges):
            unranked = [t for t in (left, right, token) if encoder.made_by[t] == _NONE]
            if [t for t in unranked if length[t] > 1] != [token]:
                raise ValueError(
                    "each token must be made by one merge, after its two parts"
                )
            encoder.made_by[token] = rank
            parts_reachable = (
                token_texts[left] in reachable and token_texts[right] in reachable
            )
            if parts_reachable and encoder._stay_apart(left, right, rank):
                reachable[token_texts[token]] = token
        for text, token in reachable.items():
            automaton.add_word(text[::-1], token)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            longest = next(filter(reachable.__contains__, prefixes), None)
            encoder.longest_prefix[token] = reachable.get(longest, _NONE)
        automaton.make_automaton()
        return encoder

    def encode(self, word: str) -> list[int]:
        """Encode a word of base symbols as token ids."""
        length = self.length
        longest_prefix = self.longest_prefix
        compatible = self.compatible
        if len(compatible) > _MAX_CACHED_PAIRS:
            compatible.clear()
        # Positions index the reversed word, so they count down to -1. The automaton reports the
        # longest match ending at each position first, so `setdefault` keeps that one.
        longest_match: dict[int, int] = {}
        deque(
            starmap(longest_match.setdefault, self.automaton.iter(word[::-1])), maxlen=0
        )
        tokens: list[int] = []
        position, vocab_size = len(word) - 1, len(length)
        token = longest_match.get(position)
        while position >= 0:
            while token == _NONE:
                last_token = tokens.pop()
                position += length[last_token]
                token = longest_prefix[last_token]
            is_compatible = not tokens or compatible.get(
                pair_key := tokens[-1] * vocab_size + token
            )
            if is_compatible is None:
                is_compatible = compatible[pair_key] = self._stay_apart(
                    tokens[-1], token, len(self.merges)
                )
            if is_compatible:
                tokens.append(token)
                position -= length[token]
                token = longest_match.get(position)
            else:
                token = longest_prefix[token]
        return tokens

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below `rank_limit` would cross the token boundary.

        Undoes the merges of both tokens in reverse order. At each step, the pair at the boundary
        must have no merge that would precede the one just undone. The leftmost merge wins ties.
        """
        made_by, ranks = self.made_by, self.ranks
        while ranks.get((left, right), rank_limit) >= rank_limit:
            if made_by[left] > made_by[right]:
                rank_limit = made_by[left]
                left = self.merges[rank_limit][1]
            elif made_by[right] != _NONE:
                rank_limit = made_by[right] + 1
                right = self.merges[rank_limit - 1][0]
            else:
                return True
        return False

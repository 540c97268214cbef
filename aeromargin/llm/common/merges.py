"""Check which tokens can be adjacent in the output of byte-pair encoding (BPE).

A token sequence is the canonical encoding of its text if and only if every adjacent pair is
canonical (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A pair is not
canonical if a merge across its boundary would apply before both tokens are complete.
"""

import math
import os
from collections.abc import Mapping
from pathlib import Path

from aeromargin.errors import ArgumentError

# The tokens along one side of a merge tree, as (token id, rank of the merge that consumes it).
Edge = tuple[tuple[int, float], ...]


class MergeRules:
    """BPE merge rules derived from a ranked vocabulary. Token ids follow the order of ``ranks``.

    The lowest-ranked merge applies first, with ties going to the leftmost pair.
    """

    def __init__(self, ranks: Mapping[bytes, float] | Mapping[str, float]):
        token_ids = {token: token_id for token_id, token in enumerate(ranks)}
        self.merges: list[dict[int, float]] = [{} for _ in ranks]
        self.left_edges: list[Edge] = [
            ((token_id, math.inf),) for token_id in token_ids.values()
        ]
        self.right_edges: list[Edge] = list(self.left_edges)
        for token in sorted((token for token in ranks if len(token) > 1), key=len):
            left, right = (token_ids[part] for part in _find_merge_pair(token, ranks))
            token_id, rank = token_ids[token], ranks[token]
            self.merges[left][right] = rank
            self.left_edges[token_id] += ((left, rank), *self.left_edges[left][1:])
            self.right_edges[token_id] += ((right, rank), *self.right_edges[right][1:])

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether the tokens' concatenated text encodes to exactly this pair."""
        for suffix_id, suffix_merge_rank in self.right_edges[left]:
            merge_ranks = self.merges[suffix_id]
            for prefix_id, prefix_merge_rank in self.left_edges[right]:
                rank = merge_ranks.get(prefix_id)
                if (
                    rank is not None
                    and rank < suffix_merge_rank
                    and rank <= prefix_merge_rank
                ):
                    return False
        return True


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ArgumentError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return Path(folder, filename)


def _find_merge_pair(token, ranks: Mapping) -> list:
    """Return the two tokens joined by the final merge that produces ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    prev_rank = -math.inf
    while len(parts) > 2:
        pairs = enumerate(zip(parts, parts[1:]))
        rank, i = min(
            (ranks.get(left + right, math.inf), i) for i, (left, right) in pairs
        )
        if not prev_rank <= rank <= ranks[token]:
            raise ArgumentError(
                f"The token {token!r} is not built by merges of rising rank."
            )
        parts[i : i + 2], prev_rank = [parts[i] + parts[i + 1]], rank
    return parts

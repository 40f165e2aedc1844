"""Top-k vector search that avoids scoring every query-candidate pair.

Both searches take ``queries(query_id, vector)`` and ``candidates(candidate_id, vector)``, with
unique 64-bit ids, and return ``(query_id, position, candidate_id, score)``. Scores within 1e-12 of
each other are tied, and ties are broken by the smaller ``candidate_id``.

Candidates within a size limit are broadcast. Larger sets are partitioned into cells, each with an
upper bound on its scores. A first pass over the most promising candidates gives each query a score
floor (a lower bound on its k-th best score), and a second pass searches only the cells whose upper
bound reaches that floor.
"""

from reelrank.operators.search.cosine import nearest_by_cosine
from reelrank.operators.search.inner_product import (
    top_inner_products,
    top_inner_products_among,
)
from reelrank.operators.search.passes import SearchLimits

__all__ = [
    "SearchLimits",
    "nearest_by_cosine",
    "top_inner_products",
    "top_inner_products_among",
]

"""Near-duplicate detection with MinHash and an LSH forest.

``minhash`` computes a signature for each text, ``forest`` sorts the signatures to generate
candidate pairs, ``crowds`` runs an exact similarity join on regions that remain unresolved, and
``components`` groups the verified pairs into connected components.
"""

from tripmill.llm.near_dedup.groups import drop_near_duplicates, find_near_duplicates

__all__ = ["drop_near_duplicates", "find_near_duplicates"]

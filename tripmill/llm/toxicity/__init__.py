"""Toxicity scoring with a k-nearest-neighbour (k-NN) classifier over labelled examples.

``terms`` converts texts to TF-IDF vectors, ``block_max`` runs exact k-NN search by cosine
similarity, and ``classifier`` fits both and converts the neighbours' votes to calibrated scores.
"""

from tripmill.llm.toxicity.classifier import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)

__all__ = ["drop_toxic", "fit_toxicity_model", "score_toxicity"]

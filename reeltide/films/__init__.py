"""Per-film metrics: the release feature table and related analyses.

Functions here take typed reviews (``reeltide.reviews.typed``) and the raw catalog.
"""

"""Models trained on historical operations data.

Each model is trained on dates before a cutoff, saved to an output folder, and reloaded to score the
holdout period. Holdout metrics are written alongside it. Site and agent effects are stored as tables
and joined at scoring time, because their cardinality grows with the operation.
"""

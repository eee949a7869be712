"""Purchase classifiers on MLlib: base learners, stacking and the boosted model."""

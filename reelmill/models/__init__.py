"""Models trained on ratings: predictors, recommenders, segments and embeddings."""

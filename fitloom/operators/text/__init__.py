"""Text mining: term counts, term weighting, lexicons, grammar, similarity, topic models and word embeddings."""

"""Feature engineering: scaling, encoding, expansion and projection."""

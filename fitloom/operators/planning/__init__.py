"""Action selection based on long-term reward."""

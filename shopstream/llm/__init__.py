"""Training-data preparation at cluster scale: language, quality, duplicates, tokens, packing."""

"""Training-data preparation: archives, language ID, de-duplication, quality, mixing, packing."""

"""Training-data preparation for language models: cleaning, de-duplication, scoring, mixing and packing."""

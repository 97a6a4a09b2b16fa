"""Training-data operators: extraction, cleaning, deduplication, mixing and packing of text corpora."""

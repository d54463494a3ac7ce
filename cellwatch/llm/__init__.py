"""Training-data operators: tokens, packing, conversations, archives, quality, secrets and duplicates."""

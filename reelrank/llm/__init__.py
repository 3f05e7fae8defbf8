"""Training-data operators: text quality, language, near copies, privacy, tokens, packing, search."""
